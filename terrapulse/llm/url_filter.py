"""Judging page addresses by a list of hosts and paths.

The rules are kept as one file: a sorted array of 64-bit XXH64 keys and the full
strings behind them. Every executor maps the file into memory, so its Python
workers share one copy. A page's host, its parent domains and the beginnings of
its path are looked up by binary search, all pages of a batch at once, and a hit
counts only if the stored string is the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm.schema import extended
from terrapulse.session import fresh_state_dir

ALLOW, BLOCK = "allow", "block"
#: Largest rule file, about 50 bytes a rule; it passes through the driver.
MAX_INDEX_BYTES = 1 << 30


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty if there is no ://."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def index_bytes(rules: Iterable[tuple[str, str]]) -> bytes:
    """The rule file: entry count, number of path lengths, most labels of a host, keys, string ends, kinds, path lengths, strings.

    Hosts are entries of their own (kind 0), so that most pages need no look at
    their path. Kind 1 allows, kind 2 blocks. Of a rule given twice the first counts.
    """
    kinds: dict[bytes, int] = {}
    lengths, labels = set(), 1
    for verdict, rule in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule allows or blocks, not {verdict!r}")
        host, slash, path = rule.partition("/")
        if not host:
            raise ValueError(f"rule {rule!r} names no host")
        kinds.setdefault(host.encode() + b"\n", 0)
        kinds.setdefault(rule.encode(), 1 if verdict == ALLOW else 2)
        lengths.add(len(slash + path))
        labels = max(labels, host.count(".") + 1)
    entries = sorted((xxhash.xxh64_intdigest(s), s, k) for s, k in kinds.items())
    ends = np.cumsum([len(s) for _, s, _ in entries], dtype=np.int64)
    parts = [
        np.array([len(entries), len(lengths), labels], np.int64),
        np.array([key for key, _, _ in entries], np.uint64),
        ends,
        np.array([k for _, _, k in entries], np.int64),
        np.array(sorted(lengths, reverse=True), np.int64),
    ]
    found = b"".join([*(p.tobytes() for p in parts), *(s for _, s, _ in entries)])
    if len(found) > MAX_INDEX_BYTES:
        raise ValueError(f"the rules take {len(found)} bytes; {MAX_INDEX_BYTES} are the limit")
    return found


class RuleIndex:
    """Look-ups in a rule file that is mapped into memory."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        n, m, self.labels = (int(x) for x in raw[:24].view(np.int64))
        cut = 24 + 8 * np.array([0, n, 2 * n, 3 * n, 3 * n + m])
        self.keys = raw[cut[0] : cut[1]].view(np.uint64)
        self.ends, self.kinds, self.lengths = (raw[a:b].view(np.int64) for a, b in zip(cut[1:], cut[2:]))
        self.strings = raw[cut[4] :]

    def find(self, strings: list[bytes]) -> np.ndarray:
        """The kind of each string's entry, or -1."""
        out = np.full(len(strings), -1)
        if not len(self.keys):
            return out
        keys = np.fromiter(map(xxhash.xxh64_intdigest, strings), np.uint64, len(strings))
        at = np.searchsorted(self.keys, keys)
        for k in np.flatnonzero((at < len(self.keys)) & (self.keys[np.minimum(at, len(self.keys) - 1)] == keys)).tolist():
            # Different strings may share a key; they stand next to each other.
            for e in range(int(at[k]), len(self.keys)):
                if self.keys[e] != keys[k]:
                    break
                if self.strings[self.ends[e - 1] if e else 0 : self.ends[e]].tobytes() == strings[k]:
                    out[k] = self.kinds[e]
                    break
        return out

    def judge(self, hosts: list[str], paths: list[str]) -> tuple[list[str | None], list[str]]:
        """For each page, the longest rule that fits and its verdict; without one, None and allow."""
        rules: list[str | None] = [None] * len(hosts)
        verdicts = [ALLOW] * len(hosts)
        rows, domains = [], []
        for row, host in enumerate(hosts):
            # No rule has more labels than this many.
            host = ".".join(host.rsplit(".", self.labels)[-self.labels :])
            while host:
                rows.append(row)
                domains.append(host)
                host = host.partition(".")[2]
        known = np.flatnonzero(self.find([d.encode() + b"\n" for d in domains]) == 0).tolist()
        tries = [(rows[k], domains[k] + paths[rows[k]][:n]) for k in known for n in self.lengths.tolist() if n <= len(paths[rows[k]])]
        for (row, rule), kind in zip(tries, self.find([rule.encode() for _, rule in tries]).tolist()):
            if kind > 0 and (rules[row] is None or len(rule) > len(rules[row])):
                rules[row], verdicts[row] = rule, ALLOW if kind == 1 else BLOCK
        return rules, verdicts


def ship_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Writes the rule file to shared storage and has every executor fetch it; returns its name there."""
    jvm, folder = spark.sparkContext._jvm, fresh_state_dir(spark, "url-rules")
    name = f"url-rules-{folder.rpartition('/')[2]}.bin"
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = files.create(path)
    out.write(bytearray(index_bytes(rules)))
    out.close()
    files.deleteOnExit(path.getParent())
    spark.sparkContext.addFile(files.makeQualified(path).toString())
    return name


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judges every page by its address: id_col, host, path, rule, verdict.

    A rule is a verdict, allow or block, and a host with an optional path, such
    as ("block", "example.com/de/"). It fits its host and all hosts below it
    whose path begins with the rule's. The longest rule that fits decides; its
    string is returned as rule. Without one rule is null and the page allowed,
    as are pages whose address is null or has no ://. Rows keep their number;
    other columns are ignored.
    """
    name = ship_rules(pages.sparkSession, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            rule, verdict = index.judge(batch["host"].to_pylist(), batch["path"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())], [*batch.schema.names, "rule", "verdict"])

    url = F.col(url_col).cast("string")
    parts = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"))
    return parts.mapInArrow(run, extended(parts, "rule string, verdict string"))
