"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are compared by the generalised pigeonhole principle. The 64
bits are dealt to partitions, correlated bits together, and each partition
gets a threshold of its own such that the thresholds sum to the allowed
distance less the number of partitions plus one. Two fingerprints within the
distance then agree within the threshold on at least one partition, so only
fingerprints that do are compared. The thresholds are chosen to leave the
fewest comparisons on the fingerprints at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm.common import stage
from sparktally.llm.components import connected_components
from sparktally.sources.tables import read_table

BITS = 64
#: Candidate groups up to this size are compared pair by pair, larger ones by their neighbours.
_PAIRWISE = 24


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text's word shingles as a signed 64-bit integer.

    Words are runs between ASCII white space with A-Z in lower case. A text of
    fewer words than a shingle is one shingle, a text without words gives 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[:len(words) - size + 1].tolist()
    of, counts = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64)
    hashes = np.array([of(joined[a:b], 42) for a, b in zip(starts, (ends[size - 1:] - 1).tolist(), strict=True)], dtype="<u8")
    for lo in range(0, len(hashes), 1 << 16):
        part = hashes[lo:lo + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id, fp`` for every row of ``docs``."""
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.select(F.col(id_col).alias("id"), F.pandas_udf(of_texts, "long")(F.col(text_col)).alias("fp"))


def bit_agreement(fps: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints and, for each two bits, the sum of +1 where they agree and -1 where not."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            raw = batch["fp"].to_numpy("<i8")
            for lo in range(0, len(raw), 1 << 16):
                part = raw[lo:lo + (1 << 16)]
                bits = np.unpackbits(part.view(np.uint8).reshape(len(part), 8), axis=1, bitorder="little")
                signs = np.hstack([2.0 * bits - 1, np.ones((len(part), 1))])
                total += signs.T @ signs
        yield pd.DataFrame({"cell": np.arange(total.size), "v": total.ravel()})

    rows = fps.select("fp").mapInPandas(products, "cell int, v double").groupBy("cell").agg(F.sum("v").alias("v")).collect()
    out = np.zeros((BITS + 1) ** 2)
    for r in rows:
        out[r["cell"]] = r["v"]
    out = out.reshape(BITS + 1, BITS + 1)
    return int(out[BITS, BITS]), out


def group_bits(agreement: np.ndarray, n: int, partitions: int) -> list[list[int]]:
    """The bits in ``partitions`` groups of equal size, each grown by the bit most correlated with it."""
    strength, left, groups = np.abs(agreement[:BITS, :BITS]) / max(n, 1), set(range(BITS)), []
    for k in range(partitions):
        size = len(left) // (partitions - k)
        group = [max(sorted(left), key=lambda b: strength[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: strength[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def within(differs: np.ndarray, most: int) -> np.ndarray:
    """Odds that at most 0, 1, ..., ``most`` of independent bits differ."""
    odds = np.zeros(most + 1)
    odds[0] = 1
    for p in differs:
        odds[1:] = odds[1:] * (1 - p) + odds[:-1] * p
        odds[0] *= 1 - p
    return np.cumsum(odds)


def allocate(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds summing to ``total`` of least cost; -1 leaves a partition out.

    ``costs[i][e]`` is the cost of threshold ``e`` on partition ``i``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for e in range(-1, len(options)):
                new = (cost + (options[e] if e >= 0 else 0.0), [*chosen, e])
                if used + e not in step or new < step[used + e]:
                    step[used + e] = new
        best = step
    return best[total][1]


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _probes(groups: list[list[int]], thresholds: list[int]) -> Column:
    """The keys that two fingerprints share if they agree within a threshold on its partition."""
    keys = []
    for i, (group, e) in enumerate(zip(groups, thresholds, strict=True)):
        for left_out in combinations(group, e) if e >= 0 else ():
            mask = _mask(set(group) - set(left_out))
            keys.append(F.struct(F.lit(i * BITS**2 + _index(left_out)).alias("probe"), F.col("fp").bitwiseAND(F.lit(mask).cast("long")).alias("part")))
    return F.array(*keys)


def _index(bits: tuple[int, ...]) -> int:
    return sum((b + 1) * (BITS + 1) ** k for k, b in enumerate(bits))


def link_fingerprints(fps: DataFrame, max_bits: int = 2, partitions: int = 3) -> DataFrame:
    """Links ``a, b`` that join all fingerprints at most ``max_bits`` (up to 2) apart.

    ``fps`` holds distinct fingerprints ``fp``. Small candidate groups are
    compared pair by pair. In large ones every fingerprint is filed under
    itself and its 64 neighbours one bit away: exactly those at most two bits
    apart meet there, never more than 65 at a place, so a large group costs
    in proportion to its size and loses no link.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    n, agreement = bit_agreement(fps)
    groups = group_bits(agreement, n, partitions)
    share = (1 + agreement[BITS, :BITS] / max(n, 1)) / 2
    exact = [F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(_mask(g)).cast("long")).alias("part")) for i, g in enumerate(groups)]
    sizes = fps.select(F.inline(F.array(*exact))).groupBy("i", "part").agg(F.count("*").cast("double").alias("n"))
    same = {r["i"]: r["pairs"] for r in sizes.groupBy("i").agg(F.sum(F.col("n") * F.col("n")).alias("pairs")).collect()}
    costs = []
    for i, group in enumerate(groups):
        odds = within(2 * share[group] * (1 - share[group]), max_bits)
        probes = [1, len(group), len(group) * (len(group) - 1) // 2]
        costs.append([same.get(i, 0.0) * odds[e] / max(odds[0], 1e-300) + n * probes[e] for e in range(max_bits + 1)])
    thresholds = allocate(costs, max_bits - partitions + 1)

    keys = fps.select("fp", F.inline(_probes(groups, thresholds)))
    shared = keys.groupBy("probe", "part").agg(F.count("*").alias("n")).filter("n > 1")
    candidates = stage(keys.join(shared, ["probe", "part"]), "fingerprint-candidates")

    close = lambda x, y: (y > x) & (F.bit_count(x.bitwiseXOR(y)) <= max_bits)
    small = candidates.filter(F.col("n") <= _PAIRWISE).groupBy(F.xxhash64("probe", "part").alias("key")).agg(F.collect_set("fp").alias("fps"))
    pairs = small.select(F.explode("fps").alias("a"), "fps").select("a", F.explode(F.filter("fps", lambda y: close(F.col("a"), y))).alias("b"))

    neighbours = F.array(F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(_mask([b])).cast("long")) for b in range(BITS)])
    filed = candidates.filter(F.col("n") > _PAIRWISE).select("fp").distinct().select("fp", F.explode(neighbours).alias("place"))
    met = filed.groupBy("place").agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1)
    if max_bits == 2:
        near = met.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).filter("a != b")
    else:
        near = met.select(F.explode("fps").alias("a"), "fps").select("a", F.explode(F.filter("fps", lambda y: close(F.col("a"), y))).alias("b"))
    return pairs.union(near).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``id_col, fingerprint, component_id`` for every row of ``docs``.

    Rows whose fingerprints are at most ``max_bits`` apart are linked, and
    ``component_id`` is the smallest id that a row reaches over links, itself
    included (null only where no row of the component has an id).
    ``fingerprint`` is written as 16 hexadecimal digits. Null and empty texts
    have fingerprint zero and are linked like any others.
    """
    rows = stage(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    fps = stage(rows.groupBy("fp").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(fps.select("fp"), max_bits))
    rooted = fps.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "least_id", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    component_of = stage(rooted.join(named, "root").select("fp", "component_id"), "components")
    return rows.join(component_of, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id",
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the component of near copies it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
