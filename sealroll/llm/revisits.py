"""Resolution of not-modified captures of a web archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sealroll.llm.common import Stages

#: Header fields that a 304 response may carry and that replace the stored ones.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: str) -> Column:
    """One form for the usual spellings of an address.

    Scheme, ``www.``, user part, default port, fragment and a slash at the end
    are dropped and the host is lowered; path and query stay as they are.
    """
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(www\d*\.)?|#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^[^@]*@(www\d*\.)?", ""), r"\.?(:80|:443)?$", "")
    rest = F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"/+(?=\?|$)", "")
    return F.concat(host, rest)


def _header(headers: str, name: str) -> Column:
    values = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name)
    return F.try_element_at(F.transform(values, lambda e: F.trim(e["value"])), F.lit(1))


def _merged(stored: Column, fresh: Column) -> Column:
    """Stored headers, with those replaced that the fresh ones may replace."""
    fresh = F.map_filter(fresh, lambda k, v: F.lower(k).isin(PERMITTED))
    replaced = F.transform(F.map_keys(fresh), lambda k: F.lower(k))
    return F.map_concat(F.map_filter(stored, lambda k, v: ~F.array_contains(replaced, F.lower(k))), fresh)


def resolve_revisits(captures: DataFrame, period: str = "day") -> DataFrame:
    """Give every not-modified capture the response that it stands for.

    ``captures`` has ``record_id`` (unique), ``url``, ``captured_at``,
    ``status``, ``headers`` (a map) and ``body``. A capture with status 304 is
    joined to the latest full response (status 200 with a body) of the same
    canonical address that is strictly earlier. Returns per such capture
    ``record_id``, ``url``, ``captured_at``, ``outcome``, ``response_id``,
    ``headers`` and ``body``. The outcome is one of

    * ``resolved``: entity tags agree, or failing these the modification dates,
      or there is nothing to compare; headers are merged;
    * ``validator_mismatch``: they differ, so the body is another one: it is
      null, and the headers are the capture's own;
    * ``no_response``: there is no earlier full response, or url or time is null.

    Of responses at one instant the largest ``record_id`` counts. Null headers
    are empty ones. Other columns are not read.

    The search runs within each ``period`` of an address, and the last response
    of earlier periods is carried over, so that an address with very many
    captures is spread over many tasks. Bodies take no part in it.
    """
    stages = Stages(captures.sparkSession, "revisits")
    headers = F.coalesce("headers", F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<string>")))
    full = (F.col("status") == 200) & F.col("body").isNotNull()
    light = captures.where(full | (F.col("status") == 304)).select("record_id", "url", "captured_at", headers.alias("headers"), full.alias("full"))
    light = light.withColumn("address", canonical_url("url")).withColumn("period", F.date_trunc(period, "captured_at"))
    response = F.when(F.col("full"), F.struct("record_id", "headers"))
    light = stages.keep(light.withColumn("response", response))

    located = light.where("address is not null and captured_at is not null")
    in_period = Window.partitionBy("address", "period").orderBy("captured_at", "full", "record_id")
    found = located.withColumn("near", F.last("response", ignorenulls=True).over(in_period.rowsBetween(Window.unboundedPreceding, 0)))
    found = found.where("not full")
    last = located.groupBy("address", "period").agg(F.max_by("response", F.when(F.col("full"), F.struct("captured_at", "record_id"))).alias("last"))
    before = Window.partitionBy("address").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("address", "period", F.last("last", ignorenulls=True).over(before).alias("far")).where("far is not null")
    found = found.join(carried, ["address", "period"], "left").select("record_id", "url", "captured_at", "headers", F.coalesce("near", "far").alias("response"))
    lost = light.where("not full and (address is null or captured_at is null)")
    found = found.union(lost.select("record_id", "url", "captured_at", "headers", F.lit(None).cast(found.schema["response"].dataType)))

    found = found.withColumn("stored", F.col("response.headers"))
    tags = [F.regexp_replace(_header(h, "etag"), "^W/", "") for h in ("headers", "stored")]
    dates = [_header(h, "last-modified") for h in ("headers", "stored")]
    agree = F.coalesce(tags[0] == tags[1], dates[0] == dates[1], F.lit(True))
    outcome = F.when(F.col("response").isNull(), "no_response").when(agree, "resolved").otherwise("validator_mismatch")
    found = found.withColumn("outcome", outcome)
    merged = F.when(F.col("outcome") == "resolved", _merged(F.col("stored"), F.col("headers"))).otherwise(F.col("headers"))
    found = stages.keep(found.select("record_id", "url", "captured_at", "outcome", F.col("response.record_id").alias("response_id"), merged.alias("headers")))
    bodies = captures.where(full).select(F.col("record_id").alias("of"), "body")
    wanted = F.when(F.col("outcome") == "resolved", F.col("response_id"))
    joined = found.withColumn("wanted", wanted).join(bodies, F.col("wanted") == F.col("of"), "left")
    return joined.select("record_id", "url", "captured_at", "outcome", "response_id", "headers", "body")
