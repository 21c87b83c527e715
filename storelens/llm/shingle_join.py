"""Documents whose sets of word runs are nearly the same, joined on combinations of tokens.

Two sets with a Jaccard similarity of ``t`` share so many tokens that a set of ``n`` has at most
``n - ceil(t * n)`` tokens the other lacks.  So if every set lists its tokens from the rarest on, a
prefix of one token more holds a shared one.  A frequent token is a poor index key, though, since
everybody shares it.  Frequent tokens are therefore dealt into classes by a hash, and only
combinations of two of one class are keys; each class may then hide one shared token, for which the
prefix is extended by one more.  Rare tokens stay keys by themselves, and tokens that no other set has
need no key at all.  The number of classes follows the size of the set, so a long text has about as
many keys as tokens in its prefix.

What meets under a key is verified on the tokens themselves.  Only links that join documents count,
so a crowd under one key is first compared with one of its members at a time.  The pairs that are
still not joined after that are all compared, by sketches first.

Equal sets are one from the start.  Before tokens are counted, most sets are ruled out by the same
bound on a smaller scale: of a prefix in hash order a large enough part must be found elsewhere.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.ragged import mix64
from storelens.operators.graph import connected_components
from storelens.operators.materialize import StepTables, settings
from storelens.sources.tables import read_table

RARE = 8  # sets that share a token which is a key by itself, at most
STARS = 3  # rounds in which a crowd is compared with one of its members
SKETCH = 1024  # bits that tell most sets apart
BLOCK = 1024  # members of a crowd that one task compares with the others
EARLIER = 8  # keys before the present one under which a pair may have been met already
ROWS = 256
# a Bloom filter of the ids asked for drops most other texts before they are shuffled, whatever the table's size
FILTER_FIRST = {"spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
                "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
                "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g"}
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SALT = np.uint64(0x5851F42D4C957F2D)


def tokens_of(text: str | None, words: int) -> np.ndarray:
    """The different runs of ``words`` words of a text as sorted 64-bit numbers; a shorter text is one run.

    Words are parted by ASCII white space, and A to Z count as lower case.
    """
    from xxhash import xxh64_intdigest

    parts = text.encode().translate(_LOWER).split() if text else []
    if not parts:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, parts), np.uint64, len(parts))
    length = min(words, len(parts))
    runs = np.full(len(parts) - length + 1, length, np.uint64)
    for k in range(length):
        runs = mix64(runs ^ hashes[k:k + len(runs)])
    return np.unique(runs)


def _slack(n, percent: int):
    """How many of ``n`` tokens a set with that similarity may lack."""
    return n - -(-n * percent // 100)


def _probed(n: int, percent: int) -> int:
    """Tokens of a prefix in hash order beyond the slack, all of which must be found elsewhere."""
    return min(n, 1 + _slack(n, percent) // 2)


def _sets(docs: DataFrame, words: int, percent: int, whole: bool) -> DataFrame:
    """``id, n, a, b, tokens`` of each row: the set's size, a 128-bit digest, and its tokens or the first of them."""
    def compute(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                found = [tokens_of(t, words) for t in part.column("text").to_pylist()]
                digests = [[int(mix64(f ^ salt).sum(dtype=np.uint64).view(np.int64)) for f in found] for salt in (np.uint64(0), _SALT)]
                kept = found if whole else [f[:_slack(len(f), percent) + _probed(len(f), percent)] for f in found]
                lists = pa.ListArray.from_arrays(np.cumsum([0] + [len(f) for f in kept], dtype=np.int32),
                                                 pa.array(np.concatenate([np.zeros(0, np.uint64), *kept]).view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([len(f) for f in found], pa.int64()), *map(pa.array, digests), lists],
                                                 ["id", "n", "a", "b", "tokens"])

    return docs.mapInArrow(compute, f"id {docs.schema['id'].dataType.simpleString()}, n bigint, a bigint, b bigint, tokens array<bigint>")


def keys_of(n: int, tokens: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """The index keys of a set of ``n`` tokens, of which ``tokens`` occur in ``counts`` sets each and the others in no other."""
    order = np.lexsort((tokens, counts))
    tokens, counts = tokens[order], counts[order]
    need = _slack(n, percent) + 1 - (n - len(tokens))
    if need <= 0 or n < 2:  # too much of its own; a single token leaves nothing but equal sets
        return np.zeros(0, np.uint64)
    rare = int((counts <= RARE).sum())
    found = [mix64(tokens[:min(rare, need)])]
    if need > rare:
        often = tokens[rare:]
        # the partner may be smaller, and both must deal out their tokens alike
        for scale in range((-(-n * percent // 100)).bit_length(), n.bit_length() + 1):
            classes = mix64(often ^ _SALT) % np.uint64(max(1, (1 << scale) >> 4))
            again = np.ones(len(often), bool)
            again[np.unique(classes, return_index=True)[1]] = False  # the first of a class may be the only one shared
            end = int(np.searchsorted(np.cumsum(again), need - rare)) + 1
            by_class = np.lexsort((often[:end], classes[:end]))
            ours, kinds = often[:end][by_class], classes[:end][by_class]
            for apart in range(1, len(ours)):
                same = np.flatnonzero(kinds[apart:] == kinds[:-apart])
                if not len(same):
                    break
                found.append(mix64(mix64(ours[same] + np.uint64(scale)) ^ ours[same + apart]))
    return np.unique(np.concatenate(found))


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """``key, node, n`` for each key of each set."""
    def compute(batches):
        for batch in batches:
            for node, n, shared in zip(batch.column("node").to_pylist(), batch.column("n").to_pylist(), batch.column("shared")):
                tokens, counts = (shared.values.field(f).to_numpy() for f in ("token", "sets"))
                keys = keys_of(n, tokens.view(np.uint64), counts, percent)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), node)), pa.array(np.full(len(keys), n))],
                                                 ["key", "node", "n"])

    return sets.mapInArrow(compute, "key bigint, node bigint, n bigint")


def similar_sets(sets: DataFrame, percent: int, steps: StepTables) -> DataFrame:
    """``src, dst, similarity``: links that join all sets with at least that similarity.

    ``sets`` has ``node, n, tokens`` with a row for each different set.  Not every similar pair is
    listed, but any two similar sets are connected through the links.
    """
    tokens = sets.select("node", F.explode("tokens").alias("token"))
    common = steps.save("common", tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"))
    shared = (tokens.join(common, "token").groupBy("node").agg(F.collect_list(F.struct("token", "sets")).alias("shared"))
              .join(sets.select("node", "n"), "node").where(F.size("shared") * 100 >= F.col("n") * percent))
    shared = steps.save("shared", shared)
    index = steps.save("index", _index(shared, percent))
    crowds = steps.save("crowds", index.groupBy("key").agg(F.count("*").alias("members")).where("members > 1").select("key"))
    members = steps.save("index", index.join(crowds, "key"))
    held = steps.save("held", shared.select("node", "n", F.col("shared.token").alias("tokens")))
    steps.drop("common", "shared", "crowds")

    def verified(pairs: DataFrame) -> DataFrame:
        """Those of the pairs ``src, dst`` that are similar."""
        a, b = (held.select(F.col("node").alias(end), F.col("n").alias(f"n_{end}"), F.col("tokens").alias(f"of_{end}")) for end in ("src", "dst"))
        both = F.size(F.array_intersect("of_src", "of_dst"))
        met = pairs.join(a, "src").join(b, "dst").withColumn("both", both)
        union = F.col("n_src") + F.col("n_dst") - F.col("both")
        return met.where(F.col("both") * 100 >= union * percent).select("src", "dst", (F.col("both") / union).alias("similarity"))

    def alike(a: str, b: str):
        return F.least(a, b) * 100 >= F.greatest(a, b) * percent

    ends = F.least("node", "other").alias("src"), F.greatest("node", "other").alias("dst")
    links, groups = None, held.select("node", F.col("node").alias("component"))
    for star in range(STARS + 1):
        placed = steps.save("placed", members.join(groups, "node"))
        open_ = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                          F.min(F.struct(F.xxhash64("node", F.lit(star)).alias("drawn"), "node", "n", "component")).alias("centre"))
        open_ = steps.save("open", open_.where("least != most").select("key", "centre"))
        if open_.isEmpty():
            break
        if star < STARS:
            met = (placed.join(open_, "key").where("component != centre.component")
                   .select("node", "n", F.col("centre.node").alias("other"), F.col("centre.n").alias("other_n")).where(alike("n", "other_n")))
        else:
            met = _unjoined(placed.join(open_.select("key"), "key"), held, percent, steps)
        pairs = steps.save("pairs", met.select(*ends).distinct())
        new = steps.save(f"links-{star}", verified(pairs))
        links = new if links is None else links.union(new)
        if star < STARS and not new.isEmpty():
            linked = links.select(F.col("src").alias("id")).union(links.select("dst")).distinct()
            joined = connected_components(linked, links).withColumnRenamed("id", "node")
            groups = steps.save("groups", held.select("node").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")))
    steps.drop("index", "held", "placed", "open", "pairs", "groups", "largest", "outside")
    return links if links is not None else held.sparkSession.createDataFrame([], "src bigint, dst bigint, similarity double")


def _unjoined(placed: DataFrame, held: DataFrame, percent: int, steps: StepTables) -> DataFrame:
    """``node, other``: the pairs under a key whose ends are not joined yet and that may be similar.

    Whoever is outside the largest component under its key meets all others there, in blocks.  Most
    pairs are told apart by sketches: each token flips one of the bits, so two sets differ in at least
    as many tokens as their sketches in bits.  Texts that share a passage meet under many keys, so each row
    knows its last few keys, in one order for all; a pair that has one of them in common was met there.
    """
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("here"))
    largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("here", "component")).alias("main"), F.sum("here").alias("all"), F.max("here").alias("inside"))
    largest = steps.save("largest", largest.select("key", "main", F.ceil(F.col("all") / BLOCK).alias("blocks"),
                                                   F.ceil((F.col("all") - F.col("inside")) / BLOCK).alias("outer_blocks")))
    before = F.collect_list("key").over(Window.partitionBy("node").orderBy("key").rowsBetween(-EARLIER, -1))
    rows = placed.select("key", "node", "component").join(largest, "key").join(_sketches(held), "node").withColumn("before", before)
    rows = steps.save("outside", rows)
    kept = "key", "node", "n", "own", "component", "main", "sketch", "before"

    def dealt(rows: DataFrame, own: str, other: str, outer: bool) -> DataFrame:
        """Each row in a block of its own side, repeated for the blocks of the other side."""
        mine = F.pmod(F.xxhash64("node"), F.col(own))
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1))
        names = ("i", "j") if outer else ("j", "i")
        return rows.select(*kept, mine.alias(names[0]), "blocks", "outer_blocks").select(*kept, names[0], every.alias(names[1]), F.lit(outer).alias("outer"))

    both = dealt(rows.where("component != main"), "outer_blocks", "blocks", True).unionByName(dealt(rows, "blocks", "outer_blocks", False))
    group = "key", "i", "j"

    def compare(batches):
        held_back = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held_back is None else pa.concat_tables([held_back, table]).combine_chunks()
            places = np.stack([table.column(c).to_numpy() for c in group])
            starts = np.flatnonzero(np.append(True, (places[:, 1:] != places[:, :-1]).any(0)))
            yield from _near(table, starts, percent)
            held_back = table.slice(int(starts[-1]))  # may go on in the next batch
        if held_back is not None:
            yield from _near(held_back, np.array([0, len(held_back)]), percent)

    met = both.repartition(*(F.col(c) for c in group)).sortWithinPartitions(*group)
    return met.mapInArrow(compare, "node bigint, other bigint")


def _sketches(held: DataFrame) -> DataFrame:
    """``node, n, own, sketch``: how many tokens no other set has, and on each of ``SKETCH`` bits the parity of the others."""
    def compute(batches):
        for batch in batches:
            found = []
            for tokens in batch.column("tokens"):
                bits = (tokens.values.to_numpy().view(np.uint64) % np.uint64(SKETCH)).astype(np.int64)
                found.append(np.packbits(np.bincount(bits, minlength=SKETCH).astype(np.uint8) & 1).tobytes())
            own = batch.column("n").to_numpy() - [len(tokens) for tokens in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("n"), pa.array(own, pa.int64()), pa.array(found, pa.binary())],
                                             ["node", "n", "own", "sketch"])

    return held.mapInArrow(compute, "node bigint, n bigint, own bigint, sketch binary")


def _earlier(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The lists as rows of ``EARLIER`` numbers, and which of these are there."""
    known = np.arange(EARLIER) < lists.value_lengths().to_numpy()[:, None]
    keys = np.zeros(known.shape, np.int64)
    keys[known] = lists.flatten().to_numpy()
    return keys, known


def _near(table: pa.Table, starts: np.ndarray, percent: int):
    """The pairs of each group but the last start's whose sketches and sizes allow the similarity."""
    if len(starts) < 2:
        return
    node, n, own, component, main, outer = (table.column(c).to_numpy() for c in ("node", "n", "own", "component", "main", "outer"))
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(table), -1)
    before, known = _earlier(table.column("before").combine_chunks())
    pairs = [np.zeros((2, 0), np.int64)]
    for a, b in zip(starts[:-1], starts[1:]):
        ours, theirs = a + np.flatnonzero(outer[a:b]), a + np.flatnonzero(~outer[a:b])
        for at in range(0, len(ours), 256):
            part = ours[at:at + 256, None]
            apart = (component[part] != component[theirs]) & ((component[theirs] == main[a]) | (node[part] < node[theirs]))
            most = (n[part] + n[theirs]) * (100 - percent) // (100 + percent)  # tokens that only one of them may have
            apart &= np.abs(n[part] - n[theirs]) <= most
            most = most - own[part] - own[theirs]
            x, y = np.nonzero(apart & (most >= 0))
            for bits in (slice(0, 4), slice(None)):  # a few of the bits settle most pairs
                near = np.bitwise_count(sketch[part[x, 0], bits] ^ sketch[theirs[y], bits]).sum(1, dtype=np.int64) <= most[x, y]
                x, y = x[near], y[near]
            met = np.zeros(len(x), bool)
            for back in range(EARLIER):
                same = (before[theirs[y]] == before[part[x, 0], back][:, None]) & known[theirs[y]]
                met |= same.any(1) & known[part[x, 0], back]
            x, y = x[~met], y[~met]
            pairs.append(np.stack([node[part[x, 0]], node[theirs[y]]]))
    found = np.unique(np.concatenate(pairs, 1), axis=1)
    yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["node", "other"])


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for each row of ``docs``, repeated rows included.

    ``n_shingles`` is the number of different runs of ``words`` words.  ``component_id`` is the
    smallest id that is reachable over documents whose sets have a Jaccard similarity of at least
    ``percent``; null if only rows without an id are.  A text with fewer words is one run.  Null,
    empty and blank texts have no runs and are linked with nothing.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be 50 to 100")
    steps = StepTables(docs.sparkSession, "shingles")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = steps.save("sets", _sets(rows, words, percent, whole=False))
    nodes = (sets.where("n > 0").groupBy("a", "b").agg(F.min("id").alias("least"), F.first("n").alias("n"), F.first("tokens").alias("tokens"))
             .withColumn("node", F.monotonically_increasing_id()))
    nodes = steps.save("nodes", nodes)
    sets = steps.save("sets", sets.drop("tokens"))
    firsts = nodes.select("node", F.explode("tokens").alias("token"))
    common = steps.save("common", firsts.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1").select("token"))
    # the partner may be smaller, and so the part of its prefix that must be found elsewhere
    smaller = F.ceil(F.col("n") * percent / 100)
    least = 1 + F.floor((smaller - F.ceil(smaller * percent / 100)) / 2)
    hopeful = firsts.join(common, "token").groupBy("node").agg(F.count("*").alias("found")).join(nodes.drop("tokens"), "node").where(F.col("found") >= least)
    hopeful = steps.save("hopeful", hopeful.select("node", "a", "b", F.col("least").alias("id"), "found"))
    nodes = steps.save("nodes", nodes.select("node", "a", "b", "least"))
    # all have found some; Spark builds a Bloom filter only of rows that a comparison selects
    texts = rows.join(hopeful.where("found > 0").select("id"), "id", "left_semi").union(rows.where("id is null"))
    whole = _sets(texts, words, percent, whole=True).join(hopeful.drop("id", "found"), ["a", "b"]).groupBy("node").agg(F.first("n").alias("n"), F.first("tokens").alias("tokens"))
    with settings(docs.sparkSession, FILTER_FIRST):
        whole = steps.save("whole", whole)
    links = steps.save("links", similar_sets(whole, percent, steps).select("src", "dst"))
    groups = connected_components(links.select(F.col("src").alias("id")).union(links.select("dst")).distinct(), links).withColumnRenamed("id", "node")
    grouped = steps.save("grouped", nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    named = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = steps.save("named", grouped.join(named, "component").select("a", "b", "component_id"))
    steps.drop("nodes", "common", "hopeful", "whole", "links", "grouped")
    return sets.join(named, ["a", "b"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def document_shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of five-word runs and the group of documents with nearly the same runs."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
