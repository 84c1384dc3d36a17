"""Exact join of documents by the Jaccard similarity of their word n-grams.

If two sets are similar enough, then under any one order of all n-grams they
share one among the first few of each set. Documents are matched under an order
that puts rare n-grams first, so passages that many documents share bring few
together. A pair found so must also share a first n-gram under two further
orders, by ascending and by descending hash, before its sets are compared.

Equal sets are one class from the start. Documents that meet in large numbers are
matched again among themselves, now with all their n-grams counted, so that a
passage common to otherwise different texts brings none of them together. Where
many still share an n-gram, not all pairs are formed: the documents are compared
with one hub at a time, and the work on them ends once all are in one component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.key_filters import likely
from roomsense.llm.tables import let, words, written
from roomsense.sources.tables import read_table

SHINGLE, PERCENT = 5, 80
#: N-grams below this share of all hash values come first, the rarest before
#: the others; the rest follow by hash. Only the former have to be counted.
COUNTED = 0.2
#: More than any number of sets.
BEHIND = 2**48
#: Documents that share an n-gram are compared pair by pair up to this number,
#: and with one hub after another beyond it.
SMALL_GROUP = 32
HUB_ROUNDS = 2


def shingles(text: Column, size: int) -> Column:
    """Ascending distinct hashes of a text's n-grams. Fewer words count as one
    n-gram; a text without words has none."""

    def cut(hashes: Column) -> Column:
        n = F.size(hashes)
        runs = F.transform(F.sequence(F.lit(0), n - size), lambda i: F.xxhash64(*(hashes[i + j] for j in range(size))))
        return F.when(n >= size, runs).when(n > 0, F.array(F.xxhash64(hashes))).otherwise(F.array().cast("array<bigint>"))

    return F.sort_array(F.array_distinct(let(F.transform(words(text), lambda w: F.xxhash64(w)), cut)))


def first_places(n: Column, percent: int) -> Column:
    """How many n-grams at the start of a set of n may hold the shared one."""
    return (n - F.ceil(n * percent / 100.0 - 1e-9) + 1).cast("int")


def most_shared(a: Column, b: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether sets whose first shared n-grams stand at places a and b can
    still be similar enough."""
    return F.least(n_a - a, n_b - b) * (100 + percent) >= (n_a + n_b) * percent


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of the links (a, b) can reach."""
    both = written(edges.select("a", "b").union(edges.select("b", "a")), "links")
    labels = written(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("root")), "labels")
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "root"), "b").groupBy("a").agg(F.min("root").alias("low"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.least("root", "low").alias("to"), F.col("root").alias("before"))
        jump = labels.select(F.col("node").alias("to"), F.col("root").alias("beyond"))
        moved = written(lower.join(jump, "to", "left").select("node", F.least("to", "beyond").alias("root"), "before"), "labels")
        labels = moved.select("node", "root")
        if moved.where("root != before").isEmpty():
            return labels


def index(sets: DataFrame, counted: float) -> DataFrame:
    """(gram, id, n, place): each set's n-grams among the first under the rare-
    first order, where another set has them too. ``counted`` is the share of
    n-grams that are ordered by how many sets have them."""
    last = int(counted * 2**64) - 2**63 - 1
    low = F.filter("grams", lambda g: g <= last)
    rows = sets.select("id", "part", "n", "early", low.alias("low"), F.filter("grams", lambda g: g > last).alias("high"))
    rows = rows.withColumn("n_low", F.size("low")).select(
        "id", "part", "n", "early", "n_low", F.posexplode(F.concat("low", F.slice("high", F.lit(1), F.greatest(F.lit(0), F.col("early") - F.size("low"))))).alias("at", "key")
    )
    # Most n-grams stand in one set only. Their rows are left out before the join.
    shared = written(rows.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1"), "shared-counts")
    # One number orders the n-grams: the counted ones by their sets, the others by
    # place behind them. Lists of pairs take little memory, and of each no more than
    # the first few are needed, since an n-gram never stands before its rank there.
    by = F.when(F.col("at") < F.col("n_low"), F.col("sets")).otherwise(F.col("at") + F.lit(BEHIND))
    met = likely(rows, shared).join(shared, "key").select("id", "part", "n", "early", "n_low", F.struct(by.alias("by"), F.col("key").alias("gram")).alias("m"))
    met = met.groupBy("id", "part", "n", "early", "n_low").agg(F.sort_array(F.collect_list("m")).alias("met"))
    alone = F.col("n_low") - F.size(F.filter("met", lambda m: m["by"] < BEHIND))
    placed = met.select("id", "n", "early", alone.alias("alone"), F.posexplode(F.slice("met", F.lit(1), F.col("early"))).alias("k", "m"))
    place = F.when(F.col("m.by") >= BEHIND, F.col("m.by") - BEHIND).otherwise(F.col("alone") + F.col("k")).cast("int")
    return placed.select("id", "n", "early", place.alias("place"), "m.gram").where("place < early").drop("early")


def by_members(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The entries of n-grams that few sets share, and of those that many do."""
    counts = entries.groupBy("gram").agg(F.count("*").alias("members"))
    few = entries.join(counts.where(f"members between 2 and {SMALL_GROUP}"), "gram")
    return few, entries.join(counts.where(f"members > {SMALL_GROUP}"), "gram")


def similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets pass the other two orders and are similar."""
    # Written first, so that its size is known: few ids are sent to the sets.
    needed = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared-ids")
    known = written(sets.join(needed, "id", "left_semi").select("id", "early", "grams"), "compared-sets")
    side = lambda name: known.select(F.col("id").alias(name), F.struct("early", "grams").alias(f"{name}_set"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    a, b = F.col("a_set"), F.col("b_set")
    ascending = F.arrays_overlap(F.slice(a["grams"], F.lit(1), a["early"]), F.slice(b["grams"], F.lit(1), b["early"]))
    descending = F.arrays_overlap(F.slice(a["grams"], -a["early"], a["early"]), F.slice(b["grams"], -b["early"], b["early"]))
    common = F.size(F.array_intersect(a["grams"], b["grams"]))
    alike = let(common, lambda c: c * (100 + percent) >= percent * (F.size(a["grams"]) + F.size(b["grams"])))
    return both.where(ascending & descending).where(alike).select("a", "b")


def groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row: the number of its
    distinct n-grams and the smallest doc_id that it can reach over links
    between documents of at least ``percent`` per cent similarity.

    Texts that are null or have no words link with nothing. Rows that share a
    doc_id are one node. A null doc_id has a null component_id.
    """
    facts = docs.select("doc_id", shingles(F.col("text"), size).alias("grams"))
    facts = written(facts.withColumns({"n_shingles": F.size("grams").cast("long"), "key": F.struct(F.xxhash64("grams"), F.hash("grams")), "row": F.monotonically_increasing_id()}), "shingles")
    real = facts.where("n_shingles > 0 and doc_id is not null")
    place = F.struct("doc_id", "row")
    classes = real.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    copies = written(real.join(classes, "key").where("row != first.row").select("row", F.col("doc_id").alias("copy"), F.col("first.doc_id").alias("id")), "copies")

    # Only where a doc_id has several rows do their sets need a mark of their own.
    repeated = written(real.groupBy(F.col("doc_id").alias("id")).count().where("count > 1").select("id", F.lit(True).alias("repeated")), "repeated-ids")
    sets = real.join(copies.select("row"), "row", "left_anti").select(F.col("doc_id").alias("id"), "row", "grams").join(repeated, "id", "left")
    sets = sets.select("id", F.when(F.col("repeated"), F.col("row")).otherwise(0).alias("part"), "grams")
    sets = sets.withColumn("n", F.size("grams")).withColumn("early", first_places(F.col("n"), percent))
    few, many = by_members(written(index(sets, COUNTED), "shared-grams"))
    crowded = sets.join(written(many.select("id").distinct(), "crowded-ids"), "id", "left_semi")
    few_again, large = by_members(written(index(crowded, 1.0), "recounted-grams"))
    can = most_shared(F.col("place_a"), F.col("place_b"), F.col("n_a"), F.col("n_b"), percent)

    def met_in(small: DataFrame) -> DataFrame:
        left, right = (small.select("gram", *(F.col(c).alias(f"{c}_{s}") for c in ("id", "n", "place"))) for s in "ab")
        return left.join(right, "gram").where("id_a < id_b").where(can).select(F.col("id_a").alias("a"), F.col("id_b").alias("b"))

    # A pair meets in one of the two counts. Joining their union would also run
    # into partitions that don't fit each other where a join splits large ones.
    pairs = met_in(few).union(met_in(few_again)).distinct()
    weight = large.groupBy("id").agg(F.sum("members").alias("weight"))
    large = written(large.drop("members").join(weight, "id"), "large-groups")

    links = written(copies.where("copy != id").select(F.col("id").alias("a"), F.col("copy").alias("b")).distinct().union(similar(written(pairs, "pairs"), sets, percent)), "similar")
    for turn in range(HUB_ROUNDS + 1):
        roots = components(links)
        if large.isEmpty():
            break
        rooted = large.join(roots, large["id"] == roots["node"], "left").withColumn("root", F.coalesce("root", "id")).drop("node")
        open_ = rooted.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.max_by(F.struct("id", "n", "place", "root"), F.struct("weight", "id")).alias("hub")).where("low != high")
        if turn == HUB_ROUNDS:
            left, right = (rooted.join(open_.select("gram"), "gram").select("gram", *(F.col(c).alias(f"{c}_{s}") for c in ("id", "n", "place", "root"))) for s in "ab")
            met = left.join(right, "gram").where("id_a < id_b")
        else:
            met = rooted.join(open_.select("gram", "hub"), "gram").where("id != hub.id")
            large = written(met.drop("hub", "root"), "large-groups")
            met = met.select(*(F.col(f"hub.{c}").alias(f"{c}_a") for c in ("id", "n", "place", "root")), *(F.col(c).alias(f"{c}_b") for c in ("id", "n", "place", "root")))
        met = met.where("root_a != root_b").where(can).select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
        links = written(links.union(similar(written(met, "pairs"), sets, percent)), "similar")
    else:
        roots = components(links)
    return facts.join(roots, facts["doc_id"] == roots["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are 85 per cent alike."""
    return groups(read_table(spark, data_dir, "documents"), 4, 85)
