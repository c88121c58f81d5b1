"""The remote address service: paged requests from executors and parsing of feature bodies.

Keys to look up are cut into batches (at most 200 keys each by default), one request each. The
service is first asked how many features match a batch, then for one page after another; pages
are requests of their own, so a key with very many features keeps no task to itself. A fixed
number of partitions bounds how many requests run at once. A request that fails is tried again.
An error, malformed or incomplete answer fails the job instead of dropping rows.
"""

from __future__ import annotations

import json
import time
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from parcelmend import schemas
from parcelmend.operators.analysis import batch_keys
from parcelmend.operators.matching import principal_addresses, usable_links
from parcelmend.sources.storage import written

LOT_LINK_LAYER = "10"
ADDRESS_LAYER = "9"


def _quote(value: str) -> str:
    return "'" + str(value).replace("'", "''") + "'"


def lot_link_where(keys) -> str:
    return "ptlotsecpn in ({})".format(",".join(_quote(k) for k in keys))


def address_where(propids) -> str:
    return "propid in ({}) and principaladdresstype = 1".format(",".join(str(int(p)) for p in propids))


@dataclass(frozen=True)
class HttpTransport:
    """Send a request as GET `<base_url>/<layer>/query`, once, and return the body."""

    base_url: str
    timeout: float = 60.0

    def __call__(self, request: Mapping) -> str:
        query = {"f": "json", "returnGeometry": "false", "where": request["where"]}
        if request["offset"] is None:
            query["returnCountOnly"] = "true"
        else:
            query |= {"outFields": request["out_fields"], "resultOffset": request["offset"],
                      "resultRecordCount": request["limit"]}
        url = f"{self.base_url.rstrip('/')}/{request['layer']}/query?{urllib.parse.urlencode(query)}"
        with urllib.request.urlopen(url, timeout=self.timeout) as response:
            return response.read().decode("utf-8")


def request_batches(keys: DataFrame, key: str, batch_size: int, checkpoint=None) -> DataFrame:
    """(batch_id, keys): distinct keys cut into batches of at most batch_size."""
    batched = batch_keys(keys, key, batch_size, checkpoint)
    return batched.groupBy("batch_id").agg(F.sort_array(F.collect_list(key)).alias("keys"))


@dataclass(frozen=True)
class FeatureClient:
    """Asks a service for all features that match batches of keys.

    `transport(request) -> body` sends one request: its layer, where, out_fields, offset (None to
    ask for the count alone), limit, attempt, and every column of its row. `prepare(requests, layer)`
    may add columns that the transport needs. At most `parallel` requests run at once. Each is tried
    `attempts` times, with growing breaks from `backoff` seconds on.
    """

    transport: Callable[[Mapping], str]
    page_size: int = 1000
    parallel: int = 4
    attempts: int = 10
    backoff: float = 1.0
    prepare: Callable[[DataFrame, str], DataFrame] | None = None

    def _ask(self, request: dict) -> dict:
        for attempt in range(1, self.attempts + 1):
            try:
                body = self.transport(request | {"attempt": attempt})
                break
            except OSError:
                if attempt == self.attempts:
                    raise
                time.sleep(min(60.0, self.backoff * 2 ** (attempt - 1)))
        answer = json.loads(body)
        if "error" in answer:
            raise ValueError(f"address service error: {answer['error']}")
        return answer

    def _answers(self, requests: DataFrame, layer: str, where_of, out_fields: str, pause: float, schema: str) -> DataFrame:
        """One row per request: how many features match, or a page of them."""
        import pandas as pd  # executor-side batches

        client = replace(self, prepare=None)  # what prepares requests stays on the driver

        def call(batches: Iterator) -> Iterator:
            for batch in batches:
                for row in batch.to_dict("records"):
                    offset = row.get("offset")
                    request = row | {"layer": layer, "where": where_of(list(row["keys"])), "out_fields": out_fields,
                                     "offset": offset, "limit": client.page_size}
                    answer = client._ask(request)
                    if offset is None:
                        value = int(answer["count"])
                    else:
                        due, got = min(client.page_size, row["n"] - offset), answer["features"]
                        if len(got) != due:
                            raise ValueError(f"address service sent {len(got)} of {due} features from {offset} on")
                        value = json.dumps({"features": got})
                    yield pd.DataFrame({"batch_id": [row["batch_id"]], "answer": [value]})
                    if pause:
                        time.sleep(pause)

        ready = self.prepare(requests, layer) if self.prepare else requests
        return ready.repartition(self.parallel).mapInPandas(call, schema)

    def fetch(self, requests: DataFrame, layer: str, where_of, out_fields: str = "*", pause: float = 0.0) -> DataFrame:
        """(batch_id, body) per page of the answers to `requests` (batch_id, keys).

        `where_of(keys)` is a request's filter; `pause` seconds pass after each request.
        """
        requests = written(requests)
        counts = written(self._answers(requests, layer, where_of, out_fields, pause, "batch_id long, answer long"))
        pages = requests.join(counts.where("answer > 0"), "batch_id").select(
            "batch_id", "keys", F.col("answer").alias("n"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("answer") - 1, F.lit(self.page_size).cast("long"))).alias("offset"))
        return self._answers(pages, layer, where_of, out_fields, pause, "batch_id long, answer string").withColumnRenamed(
            "answer", "body")


def _envelope(attributes: StructType) -> StructType:
    return StructType([
        StructField("features", ArrayType(StructType([StructField("attributes", attributes)]))),
        StructField("error", StructType([StructField("code", IntegerType()),
                                         StructField("message", StringType())])),
        StructField("exceededTransferLimit", BooleanType()),
    ])


def parse_feature_bodies(bodies: DataFrame, attributes: StructType) -> DataFrame:
    """One row per feature and one column per attribute; a body without features adds no rows.

    Malformed JSON, an error body or a truncated answer (the service's transfer limit was hit)
    fails the query rather than losing rows.
    """
    parsed = bodies.select(F.from_json("body", _envelope(attributes), {"mode": "FAILFAST"}).alias("r"))
    failed = (F.when(F.col("r.error").isNotNull(),
                     F.raise_error(F.concat(F.lit("address service error: "),
                                            F.coalesce(F.col("r.error.message"), F.lit("")))))
              .when(F.coalesce(F.col("r.exceededTransferLimit"), F.lit(False)),
                    F.raise_error(F.lit("address service answer truncated; use smaller batches"))))
    # The checks sit inside the exploded expression, so they can never be pruned away.
    features = F.coalesce(failed, F.col("r.features"))
    return parsed.select(F.explode(features).alias("f")).select("f.attributes.*")


class RemoteLookup:
    """Look lots and property ids up in the live service.

    `lot_pause` seconds pass after each request for lots. Answers are written as they come in, so
    that no later step asks the service again.
    """

    def __init__(self, client: FeatureClient, batch_size: int = 200, lot_pause: float = 2.0, checkpoint=None):
        self.client = client
        self.batch_size = batch_size
        self.lot_pause = lot_pause
        self.checkpoint = checkpoint

    def links(self, lots: DataFrame) -> DataFrame:
        requests = request_batches(lots, "ptlotsecpn", self.batch_size, self.checkpoint)
        bodies = self.client.fetch(requests, LOT_LINK_LAYER, lot_link_where, "ptlotsecpn,propid,sppropid", self.lot_pause)
        return usable_links(parse_feature_bodies(written(bodies), schemas.LOT_LINK))

    def records(self, links: DataFrame) -> DataFrame:
        requests = request_batches(links.select("propid"), "propid", self.batch_size, self.checkpoint)
        bodies = self.client.fetch(requests, ADDRESS_LAYER, address_where)
        return principal_addresses(parse_feature_bodies(written(bodies), schemas.SOURCE_ADDRESS))


__all__ = ["FeatureClient", "HttpTransport", "RemoteLookup", "address_where", "lot_link_where",
           "parse_feature_bodies", "request_batches"]
