"""Opening one tenant's and deployment's log by the topic naming scheme."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcflow.functions import rows as R
from cdcflow.operators import changelog as C
from cdcflow.plans.documents import latest_lists
from cdcflow.plans.tables import LogFolder
from cdcflow.sources.logs import distinct_records, topic_name


def namespaced_source(spark: SparkSession, logs_dir: str, tenant: str = "KNV", deployment: str = "production",
                      name: str = "PERSON", kind: str = "replication", form: str = "table",
                      table: str = "person_log", list_log: bool = False) -> DataFrame:
    """Records of one topic as a current table (``form="table"``) or a change stream.

    Topic matching is exact, and the filter reaches the Parquet scan. A list
    log (``list_log=True``) gives each key's current list as ``row``.
    Output: topic, key, offset, row.
    """
    topic = topic_name(tenant, deployment, name, kind)
    logs = LogFolder(spark, logs_dir)
    raw = logs.raw(table).where(F.col("topic") == F.lit(topic))
    if list_log:
        from cdcflow.functions.envelope import decode_list

        if form != "table":
            raise ValueError("list logs open as tables only")
        lists = latest_lists(decode_list(raw))
        return lists.select("topic", "key", "offset",
                            F.to_json(F.transform("elements", lambda e: e["cols"])).alias("row"))
    from cdcflow.functions.envelope import decode

    if form == "table":
        out = C.current_table(decode(raw))
    elif form == "stream":
        out = C.change_stream(distinct_records(decode(raw)))
    else:
        raise ValueError("form must be 'table' or 'stream'")
    return out.select("topic", "key", "offset", R.row_json("cols").alias("row"))
