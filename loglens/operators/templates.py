"""URL templates: paths that differ only in a segment with many values, taken together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.catalogue import with_request_path
from loglens.functions.logfields import is_status_code
from loglens.sources.scratch import checkpoint_root


def url_templates(log: DataFrame, max_values: int = 20) -> DataFrame:
    """(path, template, hits) for each request path that was found, with status 2xx or 3xx, at least once.

    ``log`` needs path and status.  Templates are fixed one segment after the other, from the left: where
    paths that agree so far go on with more than ``max_values`` different segments, ``*`` stands for
    them.  Paths leave as soon as no more than ``max_values`` of them agree, as nothing can change in
    the rest of theirs; so the number of steps is that of levels with many paths, not of the longest path.
    """
    if max_values < 1:
        raise ValueError("max_values must be at least 1")
    checkpoint_root(log.sparkSession)
    ok = F.coalesce(is_status_code(F.col("status"), "23"), F.lit(False))
    paths = with_request_path(log).groupBy("request_path").agg(F.count(F.lit(1)).alias("hits"), F.max(ok).alias("found")).where("found")
    none = F.array().cast("array<string>")
    # ``fixed`` segments are part of the template already, those in ``rest`` are yet to come.
    paths = paths.select(F.col("request_path").alias("path"), "hits", none.alias("fixed"), F.split("request_path", "/").alias("rest"))
    paths = paths.checkpoint(eager=True)
    finished = None
    while True:
        segments = paths.groupBy("fixed", F.get("rest", F.lit(0)).alias("segment")).agg(F.count(F.lit(1)).alias("paths"))
        levels = segments.groupBy("fixed").agg(F.sum("paths").alias("paths"), (F.count(F.lit(1)) > max_values).alias("many"))
        levels = levels.where(F.col("paths") > max_values).select("fixed", "many")
        segment = F.when(F.col("many"), F.lit("*")).otherwise(F.get("rest", F.lit(0)))
        on = F.col("many").isNotNull()
        paths = paths.join(levels, "fixed", "left").select(
            "path",
            "hits",
            F.when(on, F.array_append("fixed", segment)).otherwise(F.concat("fixed", "rest")).alias("fixed"),
            F.when(on, F.slice("rest", 2, F.greatest(F.size("rest") - 1, F.lit(0)))).otherwise(none).alias("rest"),
        ).checkpoint(eager=True)
        done = paths.where(F.size("rest") == 0).select("path", F.array_join("fixed", "/").alias("template"), "hits")
        finished = done if finished is None else finished.union(done)
        paths = paths.where(F.size("rest") > 0)
        if paths.isEmpty():
            return finished
