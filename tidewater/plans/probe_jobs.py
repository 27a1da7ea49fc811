"""Jobs over the probe topic and its consumer commit log: validation,
sighting statistics, identity groups, offsets, lag, backfill and partition
reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater import sinks
from tidewater.operators import keyed as K
from tidewater.operators import monitoring as M
from tidewater.operators import partitions as P
from tidewater.operators import probes as PR
from tidewater.operators import topics as TP
from tidewater.operators.graph import connected_components
from tidewater.session import materialize, work_path
from tidewater.sources.tables import read_table, stream_lines, topic


def _parsed(spark, base) -> DataFrame:
    return PR.parse_messages(topic(spark, base))


def valid_sightings(spark: SparkSession, base: str) -> DataFrame:
    return PR.sightings(_parsed(spark, base))


def normalize_probe_events(spark: SparkSession, base: str) -> DataFrame:
    """Parse the topic once, write valid sightings to a table and rejected
    messages with their reason to a quarantine table; return the sightings."""
    parsed = materialize(_parsed(spark, base), "parsed_probes")
    valid = PR.sightings(parsed).select(*PR.SIGHTING_COLUMNS)
    sinks.write_table(PR.rejects(parsed), work_path(spark, "probe_quarantine"))
    dest = work_path(spark, "probe_sightings")
    sinks.write_table(valid, dest)
    return spark.read.parquet(dest)


_MSGS = """(SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", key, value
FROM probe_messages)"""
_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_INT = "'^[+-]?[0-9]+$'"
_PARSED = f"""(WITH t AS (SELECT *, try(decode(value)) AS txt FROM {_MSGS}),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt, '$.macDevice') = 'ARRAY' THEN txt END AS js FROM t),
e AS (SELECT *, json_array_length(js, '$.macDevice') AS n, json_extract(js, '$.macDevice[0]') AS el FROM j),
f AS (SELECT *, json_extract_string(el, '$.macAddress') AS mac, json_extract_string(el, '$.deviceNo') AS dev, json_extract_string(el, '$.collectTime') AS ct,
  [json_extract_string(el, '$.msgType'), json_extract_string(el, '$.scanTime'), json_extract_string(el, '$.inOutFlag'), json_extract_string(el, '$.deviceType'), json_extract_string(el, '$.fieldIntensity'), json_extract_string(el, '$.longitude'),
   json_extract_string(el, '$.latitude'), json_extract_string(el, '$.coordinate.x'), json_extract_string(el, '$.coordinate.y')] AS nums FROM e)
SELECT *, CASE WHEN js IS NULL THEN 'bad_json' WHEN n = 0 THEN 'empty'
  WHEN mac IS NULL OR length(mac) <> 12 THEN 'bad_mac'
  WHEN dev IS NULL OR dev = '' THEN 'bad_device'
  WHEN ct IS NULL OR NOT (ct = '' OR (regexp_full_match(ct, {_INT}) AND try_cast(ct AS BIGINT) IS NOT NULL)) THEN 'bad_time'
  WHEN len(list_filter(nums, lambda x: x IS NOT NULL AND x <> '' AND NOT regexp_full_match(x, {_NUM}))) > 0 THEN 'bad_number'
  END AS reason FROM f)"""


def _int_sql(x):
    return (f"coalesce(CASE WHEN regexp_full_match({x}, {_INT}) THEN try_cast({x} AS INTEGER) END, "
            f"CASE WHEN regexp_full_match({x}, {_NUM}) THEN try_cast(try_cast({x} AS DOUBLE) AS INTEGER) END, 0)")


def _dbl_sql(x):
    return f"coalesce(CASE WHEN regexp_full_match({x}, {_NUM}) THEN try_cast({x} AS DOUBLE) END, 0.0)"


_SIGHTINGS = f"""(SELECT topic, "partition", "offset", "timestamp", mac, dev AS dev_no,
  CASE WHEN ct = '' THEN 0 ELSE ct::BIGINT END AS collect_time, ct AS collect_time_record,
  CASE WHEN ct = '' THEN 0 ELSE ct::BIGINT END AS first_collect_time, CASE WHEN ct = '' THEN 0 ELSE ct::BIGINT END AS last_collect_time,
  {_int_sql("json_extract_string(el, '$.msgType')")} AS msg_type, {_int_sql("json_extract_string(el, '$.scanTime')")} AS scan_count,
  {_int_sql("json_extract_string(el, '$.inOutFlag')")} AS in_out_flag, {_int_sql("json_extract_string(el, '$.deviceType')")} AS dev_type,
  {_dbl_sql("json_extract_string(el, '$.fieldIntensity')")} AS field_intensity, {_dbl_sql("json_extract_string(el, '$.longitude')")} AS lon,
  {_dbl_sql("json_extract_string(el, '$.latitude')")} AS lat, {_dbl_sql("json_extract_string(el, '$.coordinate.x')")} AS x, {_dbl_sql("json_extract_string(el, '$.coordinate.y')")} AS y,
  json_extract_string(el, '$.siteNo') AS site_no, json_extract_string(el, '$.vendor') AS vendor, json_extract_string(el, '$.terminalBrand') AS terminal_brand,
  CASE WHEN json_extract(el, '$.targetAttrs') IS NOT NULL AND json_type(json_extract(el, '$.targetAttrs')) <> 'NULL' THEN coalesce(json_extract_string(el, '$.targetAttrs.regionIndexCode'), '') END AS area_code,
  coalesce(json_extract_string(el, '$.linkFaceMacId'), '') AS link_face_mac_id,
  coalesce(json_extract_string(el, '$.linkBodyMacId'), '') AS link_body_mac_id, coalesce(json_extract_string(el, '$.linkRfidMacId'), '') AS link_rfid_mac_id,
  coalesce(json_extract_string(el, '$.linkVehicleMacId'), '') AS link_vehicle_mac_id
FROM {_PARSED} WHERE reason IS NULL)"""

NORMALIZE_PROBE_EVENTS_SQL = f"""SELECT topic, "partition", "offset", mac, dev_no, collect_time, collect_time_record, first_collect_time,
last_collect_time, msg_type, scan_count, in_out_flag, dev_type, field_intensity, lon, lat, x, y, site_no, vendor, terminal_brand,
area_code, link_face_mac_id FROM {_SIGHTINGS}"""


def probe_rejects(spark: SparkSession, base: str) -> DataFrame:
    return PR.rejects(_parsed(spark, base))


PROBE_REJECTS_SQL = f"""SELECT topic, "partition", "offset", reason, txt AS value FROM {_PARSED} WHERE reason IS NOT NULL"""


def terminal_presence(spark: SparkSession, base: str) -> DataFrame:
    """Presence per device and address, written over the previous table."""
    out = PR.terminal_presence(valid_sightings(spark, base))
    dest = work_path(spark, "terminal_presence")
    sinks.write_table(out, dest, mode="overwrite")
    return spark.read.parquet(dest)


TERMINAL_PRESENCE_SQL = f"""SELECT dev_no, lower(mac) AS mac, min(collect_time) AS first_collect_time, max(collect_time) AS last_collect_time,
count(*)::BIGINT AS n_messages, count(DISTINCT area_code)::BIGINT AS n_areas FROM {_SIGHTINGS} GROUP BY dev_no, lower(mac)"""


def probe_area_hourly(spark: SparkSession, base: str) -> DataFrame:
    return PR.area_hourly(valid_sightings(spark, base))


PROBE_AREA_HOURLY_SQL = f"""SELECT area_code, make_timestamp((collect_time - (collect_time % 3600000 + 3600000) % 3600000) * 1000) AS hour,
count(*)::BIGINT AS n_events, count(DISTINCT lower(mac))::BIGINT AS n_macs FROM {_SIGHTINGS} GROUP BY ALL"""


def device_daily_macs_approx(spark: SparkSession, base: str) -> DataFrame:
    return PR.device_daily_macs_approx(valid_sightings(spark, base))


def combine_by_key(spark: SparkSession, base: str) -> DataFrame:
    return K.combine_by_key(valid_sightings(spark, base), "dev_no", "scan_count")


COMBINE_BY_KEY_SQL = f"SELECT dev_no, sum(scan_count)::BIGINT AS total, count(*)::BIGINT AS n FROM {_SIGHTINGS} GROUP BY dev_no"


def mac_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    """Connected groups of addresses and the linked ids seen with them."""
    s = materialize(PR.identities(valid_sightings(spark, base)), "identities")  # messages are parsed once
    edges = PR.identity_edges(s)
    macs = s.select(F.col("mac").alias("node")).distinct()
    groups = connected_components(edges.select(F.col("mac").alias("a"), F.col("node").alias("b")), macs)
    kinds = (macs.select("node", F.lit("mac").alias("kind"))
             .unionByName(edges.select("node", "kind")).distinct())
    return kinds.join(groups, "node").select("node", "kind", "group_id")


def offset_audit(spark: SparkSession, base: str) -> DataFrame:
    return TP.offset_audit(topic(spark, base))


OFFSET_AUDIT_SQL = """SELECT topic, "partition", count(DISTINCT "offset")::BIGINT AS n, min("offset") AS min_offset, max("offset") AS max_offset,
(max("offset") - min("offset") + 1) AS span, (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing
FROM probe_messages GROUP BY ALL"""


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    return TP.consumer_lag(read_table(spark, base, "consumer_offsets"), topic(spark, base))


_POS = """(SELECT group_id, topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS position
FROM consumer_offsets GROUP BY ALL)"""
CONSUMER_LAG_SQL = f"""WITH e AS (SELECT topic, "partition", max("offset") + 1 AS log_end FROM probe_messages GROUP BY ALL)
SELECT group_id, topic, "partition", position, log_end, log_end - position AS lag FROM {_POS} LEFT JOIN e USING (topic, "partition")"""


def device_health(spark: SparkSession, base: str) -> DataFrame:
    """Traffic, redeliveries, rejects, longest silence and typical delay of each device and day."""
    return M.device_health(materialize(M.checked_messages(topic(spark, base)), "checked_messages"))


DEVICE_HEALTH_SQL = f"""WITH s AS (SELECT topic, "partition", "offset", count(*) AS stored FROM probe_messages GROUP BY ALL),
m AS (SELECT try(decode(key)) AS device, epoch_us("timestamp") AS stamp, stored, reason, ct,
  stamp - lag(stamp) OVER (PARTITION BY try(decode(key)) ORDER BY "timestamp") AS pause FROM {_PARSED} JOIN s USING (topic, "partition", "offset"))
SELECT device, make_timestamp(stamp)::DATE AS day, count(*)::BIGINT AS n_messages, (sum(stored) - count(*))::BIGINT AS n_redelivered,
  count(reason)::BIGINT AS n_rejected, max(pause)::BIGINT AS longest_silence_us,
  median(stamp - try_cast(ct AS HUGEINT) * 1000) FILTER (WHERE reason IS NULL AND ct <> '') / 1000 AS median_delay_ms
FROM m GROUP BY ALL"""


def delivery_delay(spark: SparkSession, base: str) -> DataFrame:
    """Hour by hour, how long messages waited for each consumer group and how many are unread."""
    return M.delivery_delay(topic(spark, base), read_table(spark, base, "consumer_offsets"))


DELIVERY_DELAY_SQL = f"""WITH m AS (SELECT g.group_id, m.*, (SELECT min(committed_at) FROM consumer_offsets c WHERE c.group_id = g.group_id
  AND c.topic = m.topic AND c."partition" = m."partition" AND c.next_offset > m."offset") AS read_at
  FROM {_MSGS} m JOIN (SELECT DISTINCT group_id, topic FROM consumer_offsets) g USING (topic))
SELECT group_id, topic, date_trunc('hour', "timestamp") AS hour, count(*)::BIGINT AS n_messages,
  (count(*) - count(read_at))::BIGINT AS n_unread, median(epoch_us(read_at) - epoch_us("timestamp"))::DOUBLE AS median_delay_us,
  max(epoch_us(read_at) - epoch_us("timestamp"))::BIGINT AS max_delay_us FROM m GROUP BY ALL"""


def read_from_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Backfill for group 'loader-b' and write its next ledger."""
    rows, ledger = TP.read_from_offsets(topic(spark, base), read_table(spark, base, "consumer_offsets"), "loader-b")
    sinks.write_table(ledger, work_path(spark, "ledger"))
    return rows


READ_FROM_OFFSETS_SQL = f"""SELECT m.topic, m."partition", m."offset", try(decode(m.key)) AS key, try(decode(m.value)) AS value, m."timestamp"
FROM {_MSGS} m LEFT JOIN (SELECT * FROM {_POS} WHERE group_id = 'loader-b') p USING (topic, "partition")
WHERE m."offset" >= coalesce(p.position, 0)"""


def partition_profile(spark: SparkSession, base: str) -> DataFrame:
    return P.partition_profile(topic(spark, base))


def cogroup(spark: SparkSession, base: str) -> DataFrame:
    docs = read_table(spark, base, "track_docs").filter(F.col("dev_no").isNotNull())
    msgs = PR.distinct_messages(topic(spark, base)).filter(F.col("key").isNotNull()).select(
        F.col("key").cast("string").alias("dev_no"), "offset")
    return K.cogroup(docs, msgs, "dev_no", "_id", "offset")


COGROUP_SQL = f"""WITH l AS (SELECT dev_no, list(_id ORDER BY _id) AS v FROM track_docs WHERE dev_no IS NOT NULL GROUP BY dev_no),
r AS (SELECT decode(key) AS dev_no, list("offset" ORDER BY "offset") AS v FROM {_MSGS} WHERE key IS NOT NULL GROUP BY 1)
SELECT dev_no, coalesce(l.v, []::VARCHAR[]) AS "left", coalesce(r.v, []::BIGINT[]) AS "right" FROM l FULL JOIN r USING (dev_no)"""


def group_values(spark: SparkSession, base: str) -> DataFrame:
    return K.group_values(read_table(spark, base, "track_docs"), "mac_address", "dev_no")


GROUP_VALUES_SQL = """SELECT mac_address, coalesce(list(dev_no ORDER BY dev_no) FILTER (WHERE dev_no IS NOT NULL), []::VARCHAR[]) AS "values"
FROM track_docs WHERE mac_address IS NOT NULL GROUP BY mac_address"""


def flat_map_values(spark: SparkSession, base: str) -> DataFrame:
    return K.flat_map_values(read_table(spark, base, "track_docs"), ["_index", "_id", "mac_address"], "link_ids",
                             "link_id").select("_index", "_id", "pos", "mac_address", "link_id")


FLAT_MAP_VALUES_SQL = """SELECT _index, _id, (i - 1)::INTEGER AS pos, mac_address, link_ids[i] AS link_id
FROM (SELECT *, unnest(range(1, len(link_ids) + 1)) AS i FROM track_docs WHERE link_ids IS NOT NULL) WHERE link_ids[i] IS NOT NULL"""


def tag_partition(spark: SparkSession, base: str) -> DataFrame:
    return P.tag_partition(read_table(spark, base, "posts"), "user").select("_index", "_id", "label")


def map_partitions(spark: SparkSession, base: str) -> DataFrame:
    """Each partition of the stream lines reversed, with a suffix on every line."""
    lines = stream_lines(spark, base).select("ts", "channel", "line")
    schema = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("channel", T.StringType()),
                           T.StructField("line", T.StringType())])
    return P.map_partitions(lines, P.reverse_with_suffix("line", "_mapped"), schema)
