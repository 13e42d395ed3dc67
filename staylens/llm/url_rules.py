"""Judge URLs by a list of host and path rules held in a memory-mapped digest array.

The index is one file: the sorted 64-bit xxhash keys of all rules, where each rule's
text ends, its verdict, and the texts. Spark hands the file to every executor once;
tasks map it into memory, so a list may be larger than a task's memory. A URL is cut
into the (host suffix, path prefix) strings that could be rules, all of them are looked
up by vectorised binary search, and a hit counts only if the stored text is equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import run_folder

#: Rules of the standard list: host and path prefix, and what happens to URLs below them.
DEFAULT_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
VERDICTS = ("allow", "block")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str = "url") -> Column:
    """Host after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without one."""
    return F.translate(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: str = "url") -> Column:
    """Path after the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _shape(rule: str) -> tuple[int, int]:
    """Number of host labels and length of the path prefix."""
    host, slash, path = rule.partition("/")
    return host.count(".") + 1, len(slash + path)


def build_rule_index(spark: SparkSession, rules: Iterator[tuple[str, str]] | tuple[tuple[str, str], ...]) -> str:
    """Write the index of ``(rule, verdict)`` pairs and hand it to the executors; returns its file name.

    A rule is a host, then the start of a path (``example.org/en/``). Of rules with
    the same text the last one counts.
    """
    kept = dict(rules)
    texts = [r.encode() for r in kept]
    keys = np.array([xxhash.xxh64_intdigest(t) for t in texts], np.uint64)
    order = np.argsort(keys, kind="stable")
    shapes = np.array(sorted({_shape(r) for r in kept}), np.int64).reshape(-1, 2)
    verdicts = np.array([VERDICTS.index(v) for v in kept.values()], np.int64)[order]
    texts = [texts[i] for i in order]
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    head = np.array([len(texts), len(shapes)], np.int64)
    path = run_folder(spark, "url-rules") + ".index"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    for part in (head, shapes, keys[order], ends, verdicts, b"".join(texts)):
        data = bytes(part)
        for at in range(0, len(data), 1 << 20):
            out.write(bytearray(data[at : at + (1 << 20)]))
    out.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


class RuleIndex:
    """The memory-mapped index of one executor."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n, shapes = data[:16].view(np.int64)
        cuts = 16 + np.cumsum([0, 16 * shapes, 8 * n, 8 * n, 8 * n])
        self.shapes = data[cuts[0] : cuts[1]].view(np.int64).reshape(-1, 2)
        self.keys = data[cuts[1] : cuts[2]].view(np.uint64)
        self.ends = data[cuts[2] : cuts[3]].view(np.int64)
        self.verdicts = data[cuts[3] : cuts[4]].view(np.int64)
        self.texts = data[cuts[4] :]

    def text(self, at: int) -> bytes:
        return self.texts[self.ends[at - 1] if at else 0 : self.ends[at]].tobytes()

    def find(self, candidates: list[bytes]) -> np.ndarray:
        """Position of each candidate in the list of rules, -1 if it is none."""
        wanted = np.array([xxhash.xxh64_intdigest(c) for c in candidates], np.uint64)
        at = np.searchsorted(self.keys, wanted)
        found = np.full(len(candidates), -1)
        for i in np.flatnonzero(at < len(self.keys)):
            j = int(at[i])
            while j < len(self.keys) and self.keys[j] == wanted[i]:
                if self.text(j) == candidates[i]:
                    found[i] = j
                    break
                j += 1
        return found

    def longest(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        """Position of the longest rule that fits each URL, -1 if none does."""
        best, size = np.full(len(hosts), -1), np.zeros(len(hosts), np.int64)
        for labels, length in self.shapes.tolist():
            rows, candidates = [], []
            for i, (host, path) in enumerate(zip(hosts, paths)):
                parts = host.rsplit(".", labels)
                if len(path) >= length and len(parts) >= labels:
                    rows.append(i)
                    candidates.append((".".join(parts[-labels:]) + path[:length]).encode())
            found = self.find(candidates)
            hit = found >= 0
            at, found = np.array(rows, np.int64)[hit], found[hit]
            longer = np.array([len(c.decode()) for c, h in zip(candidates, hit) if h], np.int64)
            better = longer > size[at]
            best[at[better]], size[at[better]] = found[better], longer[better]
        return best


@lru_cache(2)
def _opened(path: str) -> RuleIndex:
    return RuleIndex(path)


def judge_urls(pages: DataFrame, rules=DEFAULT_RULES, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of (page_id, url).

    A rule fits its host and all subdomains if the path starts with the rule's; the
    longest wins. Without a fitting rule the rule is null and the verdict ``default``:
    the list names what is known, all else passes. A null url, or one without
    ``://``, has an empty host and path. Repeated rows are judged one by one.
    """
    name = build_rule_index(pages.sparkSession, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _opened(SparkFiles.get(name))
        for batch in batches:
            best = index.longest(batch["host"].to_pylist(), batch["path"].to_pylist()).tolist()
            rule = pa.array([index.text(i).decode() if i >= 0 else None for i in best], pa.string())
            verdict = pa.array([VERDICTS[index.verdicts[i]] if i >= 0 else default for i in best], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], ["page_id", "host", "path", "rule", "verdict"])

    urls = pages.select(F.col("page_id").cast("long").alias("page_id"), url_host().alias("host"), url_path().alias("path"))
    return urls.mapInArrow(judge, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's url judged by the standard list."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
