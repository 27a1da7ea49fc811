"""tidewater: Spark-native jobs for text, logs, keyed records, wide-column cells,
JSON documents, message logs and event streams.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
``pyspark.sql.functions`` so Catalyst sees the whole plan; the ``plans`` package
wires operators to tables and sinks as runnable jobs.
"""

from tidewater.session import build_session, work_path

__all__ = ["build_session", "work_path"]
