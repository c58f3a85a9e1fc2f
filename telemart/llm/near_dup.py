"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on whole sets.

A document is its set of shingles, runs of ``width`` neighbouring words.  Equal sets are joined first.  MinHash samples of the
others are banded: documents that share a band are candidates.  The samples are also folded into a bitmap
of parities, an odd sketch; the bits in which two of them differ tell how many samples differ, most
precisely for similar sets, and rule out most false candidates.  What remains is compared in full.

In a large band only neighbours in a few random orders are paired at first, which joins most of a group
of copies.  Members that are still apart then meet all others of their band, tile by tile, with their
sketches alone.  That joins groups whose sketches are close to families, in which each text is sent around
once and not once for each band.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from telemart.llm.arrays import LOWER, flatten, mix, runs, slices, span_hashes, words
from telemart.llm.components import components
from telemart.session import materialize, scratch_path

#: Links join sets whose intersection is at least so many hundredths of their union.
PERCENT = 80
#: Samples of a set, and how many make a band.  A pair at the threshold shares no band once in 130,000 times.
SAMPLES, ROWS = 512, 8
BANDS = SAMPLES // ROWS
#: Bits of a sketch, and how far below the threshold its estimate may lie: four standard errors.
BITS, MARGIN = 1024, 0.09
#: Each member of a band is paired with so many next ones in a random order, and with the first.  There are
#: a few such orders, so that large groups do not make new pairs in every band.
NEXT, ORDERS = 3, 3
#: Members on each side of a tile, and the shingles that they may hold together, about.
TILE, TILE_SHINGLES = 1024, 4_000_000

SIGNATURE = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text's shingles in order, and where each text's begin.  The lowest
    bits of the hashes, as many as it takes to number the texts, are 0."""
    data, offsets = flatten(texts)
    starts, ends, firsts = words(data, offsets)
    hashes = span_hashes(LOWER[data], starts, ends)
    counts = np.diff(firsts)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    place, ends, grams = np.arange(len(hashes)), np.repeat(firsts[1:], counts), hashes
    for step in range(1, width):
        following, inside = np.zeros_like(hashes), np.flatnonzero(place + step < ends)
        following[inside] = hashes[inside + step]
        grams = mix(grams * np.uint64(3) + following)
    inner = place + width <= ends
    inner[firsts[:-1][(counts > 0) & (counts < width)]] = True  # a shorter text is one shingle
    bits = np.uint64(max(len(texts) - 1, 1).bit_length())
    keys = np.sort((owner[inner] << (np.uint64(64) - bits)) | (grams[inner] >> bits))
    keys = keys[runs(keys)[0]]
    at = np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << (np.uint64(64) - bits))
    return keys << bits, np.append(at, len(keys))


def sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The signature of each document; without bands and sketch if its set is empty."""
    for batch in slices(batches, "text", 2 << 20):
        for row in range(0, batch.num_rows, 4096):
            part = batch.slice(row, 4096)
            hashes, offsets = shingles(part.column("text"), width)
            hashes &= ~np.uint64(0xFFFF)  # the same bits for any number of texts
            counts = np.diff(offsets)
            full = np.flatnonzero(counts)
            samples = _samples(hashes, np.repeat(np.arange(len(full)), counts[full]), len(full))
            place = np.arange(SAMPLES, dtype=np.uint64)
            spread = mix((samples << np.uint64(9)) + place)
            # a band takes samples that lie apart
            keys = np.zeros((len(full), BANDS), np.uint64)
            for i in range(ROWS):
                keys = mix(keys + spread[:, i * BANDS : (i + 1) * BANDS] + np.uint64(i))
            cells = np.arange(len(full))[:, None] * BITS + (spread % np.uint64(BITS)).astype(np.int64)
            odd = np.bincount(cells.ravel(), minlength=len(full) * BITS).reshape(-1, BITS) & 1
            sums = [np.add.reduceat(mix(hashes + np.uint64(i)), offsets[full]) if len(full) else hashes for i in (1, 2)]
            bands, sketches, sets = [None] * len(counts), [None] * len(counts), [None] * len(counts)
            for i, band, sketch, a, b in zip(full, keys.view(np.int64), np.packbits(odd.astype(np.uint8), axis=1), *sums, strict=True):
                bands[i], sketches[i], sets[i] = band, sketch.tobytes(), a.tobytes() + b.tobytes()
            columns = [part.column("doc_id"), pa.array(counts), pa.array(sets, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _samples(hashes: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """MinHash samples in one pass: the leading bits of a hash choose its place, and the smallest hash of
    each place is kept.  An empty place takes what the first filled one of its own random places holds."""
    place = (hashes >> np.uint64(55)).astype(np.int64)
    first = runs(owner * SAMPLES + place)[0]
    samples = np.zeros((count, SAMPLES), np.uint64)
    samples[owner[first], place[first]] = (hashes[first] >> np.uint64(16)) + np.uint64(1)
    filled = samples > 0
    rows, columns = np.nonzero(~filled)
    turn = 0
    while len(rows):
        other = (mix(np.arange(SAMPLES, dtype=np.uint64) + np.uint64(SAMPLES * (turn := turn + 1))) % np.uint64(SAMPLES)).astype(np.int64)
        source = other[columns]
        found = filled[rows, source]
        samples[rows[found], columns[found]] = samples[rows[found], source[found]]
        rows, columns = rows[~found], columns[~found]
    return samples


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs within each band of rows sorted by band, without the band.  A band may go on in the next task:
    the first member of a task's first and last band comes out with the band and no partner, to be paired
    with those of other tasks.  Members of those bands and of bands too large for all pairs come out with the band and themselves."""
    keys, ids, first, edges = np.zeros(0, np.int64), np.zeros(0, np.int64), None, []
    for batch in batches:
        keys = np.concatenate((keys, batch.column("band").to_numpy()))
        ids = np.concatenate((ids, batch.column("id").to_numpy()))
        starts, lengths = runs(keys)
        heads = np.repeat(ids[starts], lengths)
        if first is not None and keys[0] == first[0]:
            heads[: lengths[0]] = first[1]
        edges = edges or [(keys[0], heads[0])]
        pairs = [(heads, ids)] + [(ids[:-n][same], ids[n:][same]) for n in range(1, NEXT + 1) if (same := keys[n:] == keys[:-n]).any()]
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        low, high = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
        yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.nulls(len(low), pa.int64())], ["a", "b", "band"])
        large = np.zeros(len(keys), bool)
        for start in np.flatnonzero(lengths > NEXT + 1):
            large[starts[start] : starts[start] + lengths[start]] = True
        if keys[0] == edges[0][0]:
            large[: lengths[0]] = True
        yield _members(keys[large], ids[large])
        first = (keys[-1], heads[-1])
        tail = max(len(keys) - NEXT - 1, int(starts[-1]))
        keys, ids = keys[tail:], ids[tail:]
    if first:
        yield _members(keys, ids)
        band, head = zip(*{*edges, first}, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(head, pa.int64()), pa.nulls(len(head), pa.int64()), pa.array(band, pa.int64())], ["a", "b", "band"])


def _members(keys: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids), pa.array(keys)], ["a", "b", "band"])


@arrow_udf(T.DoubleType())
def estimate(a: pa.Array, b: pa.Array) -> pa.Array:
    """The similarity of two sets from their sketches."""
    left, right = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, BITS // 8) for x in (a, b))
    return pa.array(_similarity(np.bitwise_count(left ^ right).sum(1, dtype=np.int64)))


def _similarity(differ: np.ndarray) -> np.ndarray:
    """The similarity of sets whose sketches differ in so many bits."""
    samples = -BITS / 4 * np.log(np.maximum(1 - 2 * differ / BITS, 1e-9))
    return 1 - samples / SAMPLES


def linked(width: int) -> Callable[[str, str], Column]:
    """Whether two whole texts are similar enough to be linked."""

    @arrow_udf(T.BooleanType())
    def apply(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for row in range(0, len(a), 256):
            sides = pa.concat_arrays([a.slice(row, 256), b.slice(row, 256)])
            hashes, at = shingles(sides, width)
            half = len(sides) // 2
            out += [_similar(hashes[at[i] : at[i + 1]], hashes[at[half + i] : at[half + i + 1]]) for i in range(half)]
        return pa.array(out, pa.bool_())

    return apply


def _similar(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two whole sets are similar enough to be linked."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    return both > 0 and 100 * both >= PERCENT * (len(left) + len(right) - both)


def _near(sketches: np.ndarray, one: int, others: np.ndarray) -> np.ndarray:
    """The ``others`` whose sketches are close enough to that of ``one`` to be compared in full, closest first."""
    similarity = _similarity(np.bitwise_count(sketches[others] ^ sketches[one]).sum(1, dtype=np.int64))
    near = np.flatnonzero(similarity >= PERCENT / 100 - MARGIN)
    return others[near[np.argsort(-similarity[near], kind="stable")]]


def _link_tile(rows: pa.Table, width: int) -> pa.Table:
    """Links between the guests and the other members of one tile that join different components: nodes are
    documents, linked by their whole ``text``, or if there is none components, linked by close sketches."""
    whole = "text" in rows.column_names
    component = rows["component"].to_numpy().copy()
    ids = rows["id"].to_numpy() if whole else component.copy()
    sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
    if whole:
        hashes, at = shingles(rows["text"].combine_chunks(), width)
    members, links = np.flatnonzero(rows["member"].to_numpy()), []
    for guest in np.flatnonzero(rows["guest"].to_numpy()):
        for other in _near(sketches, guest, members[component[members] != component[guest]]):
            if component[guest] != component[other] and (
                not whole or _similar(hashes[at[guest] : at[guest + 1]], hashes[at[other] : at[other + 1]])
            ):
                links.append((ids[guest], ids[other]))
                component[component == component[other]] = component[guest]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _meetings(members: DataFrame) -> DataFrame:
    """Deals the members of each ``group`` to tiles, so that each guest meets every member once.

    ``members`` has group, id, component and n_shingles.  Guests lie outside the largest component of their
    group; groups of one component are left out.  Long members count by their shingles.
    """
    parts = members.groupBy("group", "component").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("n"))
    groups = parts.groupBy("group").agg(F.max(F.struct("rows", "component", "n")).alias("main"), F.sum("rows").alias("rows"), F.sum("n").alias("n"))
    sides = lambda rows, n: F.ceil(F.greatest(rows / TILE, n / TILE_SHINGLES)).cast("int") - 1
    groups = groups.where(F.col("rows") > F.col("main.rows")).select(
        "group", F.col("main.component").alias("main"), sides(F.col("rows"), F.col("n")).alias("tiles"),
        sides(F.col("rows") - F.col("main.rows"), F.col("n") - F.col("main.n")).alias("blocks"),
    )
    dealt = F.xxhash64("id")
    block, tile = F.pmod(dealt, F.col("blocks") + 1).cast("int"), F.pmod(dealt, F.col("tiles") + 1).cast("int")
    place = lambda guest, member, block, tile: F.struct(
        F.lit(guest).alias("guest"), member.alias("member"), block.alias("block"), tile.alias("tile"))
    blocks, tiles = F.sequence(F.lit(0), F.col("blocks")), F.sequence(F.lit(0), F.col("tiles"))
    as_member = lambda blocks: F.transform(blocks, lambda b: place(False, F.lit(True), b, tile))
    # a guest is also a member; the tile where it is both gets it once
    as_guest = F.transform(tiles, lambda t: place(True, t == tile, block, t))
    places = F.when(F.col("component") == F.col("main"), as_member(blocks)).otherwise(
        F.concat(as_guest, as_member(F.filter(blocks, lambda b: b != block))))
    met = members.join(groups, "group").select("group", "id", "component", F.explode(places).alias("at"))
    return met.select("group", "id", "component", "at.*")


def _link_rest(members: DataFrame, apart: DataFrame, sketches: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """Links that join different components: between the pairs ``apart``, whose sketches are close, and
    between members of the same band, large or dealt to several tasks.

    ``members`` has id, band and component.  A tile returns no more links than it has members.
    """
    link = lambda rows: rows.groupBy("group", "block", "tile").applyInArrow(lambda tile: _link_tile(tile, width), "a long, b long")
    met = materialize(_meetings(members.select(F.col("band").alias("group"), "id", "component", F.lit(1).alias("n_shingles"))))
    lean = sketches.select("id", "sketch")
    families = components(link(met.join(lean, "id")).union(apart.select("component_a", "component_b"))).toDF("component", "group")
    families = families.union(families.select("group", "group")).distinct()
    relatives = met.select("id", "component").union(apart.select("a", "component_a")).union(apart.select("b", "component_b"))
    relatives = relatives.distinct().join(families, "component").join(sketches.select("id", "n_shingles"), "id")
    met = materialize(_meetings(relatives))
    texts = docs.join(met.select(F.col("id").alias("doc_id")).distinct(), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
    return materialize(link(met.join(lean, "id").join(texts.withColumnRenamed("doc_id", "id"), "id")).distinct())


def find(docs: DataFrame, width: int = 2) -> DataFrame:
    """For every row of ``docs``: doc_id, n_shingles, component_id and kept.

    Words are lower-cased in ASCII.  ``n_shingles`` counts the distinct runs of ``width`` words; a
    text of fewer words is one shingle, and a null or blank text has an empty set and is linked with nothing.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``kept`` marks the rows that have
    it themselves.  Rows that share an id are one document in the links.  Rows without an id are
    compared with nothing.  No rows give no rows.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "signatures")
    docs.select("doc_id", "text").mapInArrow(lambda batches: sign(batches, width), SIGNATURE).write.parquet(path)
    signed = spark.read.schema(SIGNATURE).parquet(path)
    named = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    sets = materialize(named.groupBy("set_key").agg(F.min("doc_id").alias("id")))

    chosen = named.join(sets, (F.col("doc_id") == F.col("id")) & (named["set_key"] == sets["set_key"])).select("id", "n_shingles", "bands", "sketch")
    banded = chosen.select("id", F.explode("bands").alias("band"))
    ordered = banded.withColumn("turn", F.shiftrightunsigned(F.xxhash64(F.pmod("band", F.lit(ORDERS)), "id"), 40))
    ordered = ordered.repartitionByRange("band", "turn").sortWithinPartitions("band", "turn").select("id", "band")
    found = materialize(ordered.mapInArrow(_neighbours, "a long, b long, band long").distinct())
    heads = found.where("b IS NULL").select("a", "band")
    least = heads.groupBy("band").agg(F.min("a").alias("least"))
    across = heads.join(least, "band").where("a <> least").select(F.col("least").alias("a"), F.col("a").alias("b"))
    pairs = found.where("a < b").select("a", "b").union(across).distinct()

    sketches = chosen.select("id", "sketch")
    near = pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
    near = near.select("a", "b", estimate("sketch_a", "sketch_b").alias("similarity"))
    near = materialize(near.where(F.col("similarity") >= PERCENT / 100 - MARGIN))

    # first each document's most similar one before it, then all that still lie in different components
    best = near.groupBy("b").agg(F.max_by("a", F.struct("similarity", "a")).alias("a"))
    copies = named.join(sets, "set_key").select(F.col("id").alias("a"), F.col("doc_id").alias("b")).where("a <> b")
    groups = components(_confirm(best, docs, width).union(copies))
    apart = _with_component(_with_component(near.select("a", "b"), groups, "a"), groups, "b").where("component_a <> component_b")
    apart = materialize(apart)
    members = _with_component(found.where("a = b").select(F.col("a").alias("id"), "band"), groups, "id")
    members = members.withColumnRenamed("component_id", "component")
    groups = _joined(groups, _link_rest(members, apart, chosen.select("id", "n_shingles", "sketch"), docs, width))

    group = _with_component(signed.select("doc_id", "n_shingles"), groups, "doc_id").withColumnRenamed("component_doc_id", "component_id")
    return group.select("doc_id", "n_shingles", "component_id", F.equal_null("doc_id", "component_id").alias("kept"))


def _with_component(rows: DataFrame, groups: DataFrame, name: str) -> DataFrame:
    """``rows`` with the component of the node in column ``name``, or the node itself if it has none."""
    joined = rows.join(groups.toDF("_node", "_component"), F.col(name) == F.col("_node"), "left")
    return joined.withColumn(f"component_{name}", F.coalesce("_component", name)).drop("_node", "_component")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``groups`` after further ``links`` between their nodes."""
    return components(links.select("a", "b").union(groups.select("component", "node")))


def _confirm(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """The pairs whose whole texts are linked."""
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("doc_id")).join(docs.select("doc_id", "text"), "doc_id")
    texts = sides.groupBy("a", "b").agg(F.min_by("text", "doc_id").alias("first"), F.max_by("text", "doc_id").alias("second"))
    return materialize(texts.where(linked(width)("first", "second")).select("a", "b"))
