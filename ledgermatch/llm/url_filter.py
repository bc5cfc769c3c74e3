"""URL filtering with cascades of Bloom filters that never err.

A Bloom filter of the listed keys wrongly accepts a few other keys.  Because the
corpus is known, those mistakes can be listed too: the second filter holds the
corpus keys that the first accepts wrongly, the third the listed keys that the second
accepts wrongly, and so on until no mistake is left.  Over the keys of that corpus the
cascade answers membership exactly, inside the scan, with no join or shuffle.

The filters grow with the lists, not with the corpus; they travel as constants of the
query plan, which is why a list that needs more than ``MAX_FILTER_BITS`` is refused.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import materialize

BITS_PER_KEY = 12
HASHES = 4
MAX_FILTER_BITS = 1 << 28


def _positions(key: Column, seed: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(seed), F.lit(i), key), F.lit(bits)) for i in range(HASHES)]


def _bloom_filter(keys: DataFrame, seed: int) -> Callable[[Column], Column]:
    """Test for membership in a Bloom filter of column ``key`` of ``keys``."""
    bits = 64 * (keys.count() * BITS_PER_KEY // 64 + 1)
    if bits > MAX_FILTER_BITS:
        raise ValueError(f"the filter needs {bits} bits; at most {MAX_FILTER_BITS} travel with a query")
    words = [0] * (bits // 64)
    position = F.explode(F.array(*_positions(F.col("key"), seed, bits))).alias("position")
    set_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("position") % 64).cast("int"))
    for word, value in (keys.select(position).groupBy(F.expr("position div 64").alias("word"))
                        .agg(F.bit_or(set_bit)).collect()):
        words[word] = value
    table = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")

    def contains(key: Column) -> Column:
        test = F.lit(True)
        for p in _positions(key, seed, bits):
            test = test & (F.getbit(F.get(table, F.floor(p / 64).cast("int")), p % 64) == 1)
        return test

    return contains


def membership(listed: DataFrame, universe: DataFrame) -> Callable[[Column], Column]:
    """An exact test whether a key of ``universe`` is among ``listed``.

    Both tables have one string column ``key``.  NULL keys and repeats are ignored; an
    empty list accepts nothing.
    """
    listed = materialize(listed.where("key IS NOT NULL").distinct())
    inside, outside = listed, universe.where("key IS NOT NULL").join(listed, "key", "left_anti").distinct()
    filters = []
    while not inside.isEmpty():
        filters.append(_bloom_filter(inside, seed=len(filters)))
        inside, outside = materialize(outside.where(filters[-1](F.col("key")))), inside

    def is_listed(key: Column) -> Column:
        # The first filter that rejects a key settles it: an even one means "listed".
        answer = F.lit(len(filters) % 2 == 1)
        for level in reversed(range(len(filters))):
            answer = F.when(filters[level](key), answer).otherwise(F.lit(level % 2 == 1))
        return answer

    return is_listed


def _host(url: str) -> Column:
    """Host of a URL: after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _path(url: str) -> Column:
    """Path of a URL: what follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: dict[str, str], blocked_hosts: Iterable[str] = (),
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Verdict on every URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    ``rules`` maps a host and path, such as ``example.org/news/``, to ``allow`` or
    ``block``.  A rule fits its host and all subdomains if the URL's path starts with the
    rule's path; the longest fitting rule decides.  URLs under no rule are blocked if
    their host or a domain above it is among ``blocked_hosts``, and allowed otherwise.

    A URL that is NULL or lacks ``://`` has an empty host and path, and is allowed.
    Repeated pages are judged alike; other columns are ignored.
    """
    spark = pages.sparkSession
    blocked_hosts = sorted(set(blocked_hosts))
    labels = max([1, *(r.split("/")[0].count(".") + 1 for r in rules), *(h.count(".") + 1 for h in blocked_hosts)])
    lengths = sorted({len(r) - r.index("/") for r in rules})
    parts = pages.select(F.col(id_col).alias("page_id"), _host(url_col).alias("host"), _path(url_col).alias("path"))
    # The host and the domains above it, no longer than any listed one.
    names = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))),
                          lambda n: F.array_join(F.slice(names, -n, n), "."))
    keyed = parts.withColumn("_domains", F.when(F.col("host") != "", domains).otherwise(F.array().cast("array<string>")))
    prefixes = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]),
                        lambda p: p.isNotNull()) if lengths else F.array().cast("array<string>")
    keyed = keyed.withColumn("_keys", F.flatten(F.transform("_domains", lambda d: F.transform(prefixes, lambda p: F.concat(d, p)))))

    def keys(values: Iterable[str]) -> DataFrame:
        return spark.createDataFrame([(v,) for v in values], "key string")

    is_rule = membership(keys(rules), keyed.select(F.explode("_keys").alias("key")))
    is_blocking = membership(keys(r for r, v in rules.items() if v == "block"), keys(rules))
    is_blocked_host = membership(keys(blocked_hosts), keyed.select(F.explode("_domains").alias("key")))
    longest = F.array_max(F.transform(F.filter("_keys", is_rule), lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    judged = keyed.withColumn("rule", longest)
    blocked = F.when(F.col("rule").isNotNull(), is_blocking(F.col("rule"))).otherwise(F.exists("_domains", is_blocked_host))
    return judged.select("page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"))
