"""Mixing documents to target weights along a tree of levels, such as domain, language, source.

The token budget flows down the tree in proportion to the weights. A node never gets more than
its documents can give; what it can't use goes to its siblings, and only if they are full as well
does it reach the branches next to its parent. Each leaf then reads its documents in a seeded
order, epoch after epoch, until its budget is used up.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homelens.session import ensure_checkpoint_dir, scratch_path
from homelens.sources.files import write_and_read
from homelens.sources.tables import table_path

# Leaves are cut by ranges of the order's hash: 2^12 ranges, of which one is sorted.
RANGE_BITS = 12

# The shares that a balanced text collection aims at. Values that aren't named have weight 1.
FORM_WEIGHTS = {"long": 3.0, "article": 5.0, "note": 2.0}
LANGUAGE_WEIGHTS = {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}


def text_form(text: Column) -> Column:
    """The domain of a text by its extent: a note, an article or a long text."""
    return F.when(F.length(text) >= 10_000, "long").when(F.length(text) >= 1_000, "article").otherwise("note")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(column: Column, weights: Mapping[str, float]) -> Column:
    chosen = F.lit(1.0)
    for value, weight in weights.items():
        chosen = F.when(column == value, F.lit(float(weight))).otherwise(chosen)
    return chosen


def share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by ``weight``, up to each one's ``capacity``.

    Nodes are filled in order of capacity for each unit of weight. The share of one unit is the
    largest that comes up on the way: from there on, nobody is full any more.
    """
    family = Window.partitionBy(*parent)
    order = family.orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    behind = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (nodes.where(F.col("weight") > 0)
            .withColumn("unit", (F.col("budget") - before) / behind)
            .withColumn("unit", F.max("unit").over(family))
            .withColumn("budget", F.least("capacity", F.greatest(F.lit(0.0), F.col("unit") * F.col("weight"))))
            .drop("unit"))


def _with_node(rows: DataFrame, nodes: DataFrame, path: Sequence[str], how: str = "inner") -> DataFrame:
    """Join what is known of a tree node to rows that lie in it; a missing value is a value like others."""
    named = nodes.withColumnsRenamed({c: f"node_{c}" for c in path})
    same = [F.col(c).eqNullSafe(F.col(f"node_{c}")) for c in path]
    return rows.join(named, same, how).drop(*(f"node_{c}" for c in path))


def leaf_budgets(sizes: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]],
                 budget_share: float, max_epochs: int) -> DataFrame:
    """``budget`` in tokens for every leaf of the tree.

    ``sizes`` has the levels' columns and ``tokens``, a row for each leaf. The whole budget is
    ``budget_share`` of all tokens. No leaf gets more than ``max_epochs`` times its own tokens.
    """
    leaves = sizes.withColumn("all", F.lit(1))
    above = leaves.groupBy("all").agg((F.sum("tokens") * F.lit(float(budget_share))).alias("budget"))
    path = ["all"]
    for level, chosen in zip(levels, weights, strict=True):
        parent, path = path, [*path, level]
        nodes = (leaves.groupBy(*path).agg((F.sum("tokens") * F.lit(float(max_epochs))).alias("capacity"))
                 .withColumn("weight", _weight(F.col(level), chosen)).withColumn("node", F.col(level)))
        above = share_out(_with_node(nodes, above, parent), parent).select(*path, "budget")
    return above.drop("all")


def mixture_plan(units: DataFrame, levels: Sequence[str], weights: Sequence[Mapping[str, float]], seed: int,
                 budget_share: float, max_epochs: int) -> DataFrame:
    """For every leaf, its whole epochs and the last document of the epoch that is cut short.

    ``units`` has the levels' columns, ``doc_id`` and ``tokens``. Tokens are first added up by
    range of the order's hash. Only the range in which a leaf's budget runs out is sorted, so no
    task sorts a whole leaf.
    """
    sizes = units.groupBy(*levels).agg(F.sum("tokens").cast("double").alias("size"))
    budgets = leaf_budgets(sizes.withColumnRenamed("size", "tokens"), levels, weights, budget_share, max_epochs)
    whole = F.when(F.col("size") > 0, F.floor(F.col("budget") / F.col("size") + 1e-9)).otherwise(0).cast("int")
    leaves = (_with_node(sizes, budgets, levels).withColumn("epochs", whole)
              .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("size"))).checkpoint())
    ranged = (_with_node(units, leaves.select(*levels, "epochs", "rest"), levels)
              .withColumn("order", _order(F.lit(seed), F.col("epochs"), F.col("doc_id")))
              .withColumn("range", F.shiftright("order", 64 - RANGE_BITS)))
    upto = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("range"))
    cuts = (ranged.groupBy(*levels, "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
            .withColumn("upto", upto).where(F.col("upto") > F.col("rest"))
            .groupBy(*levels).agg(F.min_by(F.struct("range", (F.col("upto") - F.col("tokens")).alias("before")), "range").alias("cut"))
            .select(*levels, F.col("cut.range").alias("cut_range"), "cut.before").checkpoint())
    inside = _with_node(ranged, cuts, levels).where(F.col("range") == F.col("cut_range"))
    place = Window.partitionBy(*levels).orderBy("order", "doc_id")
    last = (inside.withColumn("upto", F.col("before") + F.sum("tokens").over(place)).where(F.col("upto") <= F.col("rest"))
            .groupBy(*levels).agg(F.max(F.struct("order", "doc_id")).alias("last")))
    ends = _with_node(cuts.drop("before"), last, levels, "left")
    plan = _with_node(leaves.select(*levels, "epochs", "budget"), ends, levels, "left")
    # Stored, so that its size is known: documents then needn't be shuffled to meet a small plan.
    return write_and_read(plan.coalesce(1), scratch_path(units.sparkSession, f"mixture-plan-{uuid.uuid4().hex}"))


def _order(seed: Column, epoch: Column, doc_id: Column) -> Column:
    """Where a document stands in one epoch of its leaf."""
    return F.xxhash64(seed, epoch, doc_id)


def epochs_of(plan: DataFrame, doc_id: Column, seed: int) -> Column:
    """How many times the mixture holds a document: whole epochs, and the one that is cut short."""
    order = _order(F.lit(seed), plan["epochs"], doc_id)
    reached = F.shiftright(order, 64 - RANGE_BITS)
    partly = (reached < plan["cut_range"]) | ((reached == plan["cut_range"]) & (F.struct(order, doc_id) <= plan["last"]))
    return plan["epochs"] + F.coalesce(partly, F.lit(False)).cast("int")


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Sequence[Mapping[str, float]], seed: int = 0,
        budget_share: float = 1.0, max_epochs: int = 4, tokens: Column | None = None) -> DataFrame:
    """``docs`` with the column ``mix_epochs``: how many times the mixture reads each document.

    ``levels`` maps the name of each level of the tree, from the top, to an expression on
    ``docs``; a missing value is a node of its own. ``weights`` has the target weights of each
    level's values. ``tokens`` defaults to the number of words. Rows that repeat a doc_id within
    a leaf stand side by side in its order. Documents without tokens cost nothing and go with
    their neighbours. Documents of a node with weight 0 are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [f"level_{k}" for k in range(len(levels))]
    count = word_count(docs["text"]) if tokens is None else F.coalesce(tokens, F.lit(0))
    units = docs.select(docs["doc_id"], count.cast("long").alias("tokens"),
                        *(c.alias(n) for n, c in zip(names, levels.values()))).checkpoint()
    plan = mixture_plan(units, names, weights, seed, budget_share, max_epochs)
    plan = plan.withColumnsRenamed({n: f"plan_{n}" for n in names})
    same = [c.eqNullSafe(plan[f"plan_{n}"]) for n, c in zip(names, levels.values())]
    return docs.join(plan, same).select(*(docs[c] for c in docs.columns if c != "mix_epochs"),
                                        epochs_of(plan, docs["doc_id"], seed).alias("mix_epochs"))


def balanced_levels(docs: DataFrame) -> dict[str, Column]:
    """Domain (the form of a text), language and source."""
    return {"domain": text_form(docs["text"]), "lang": docs["lang"], "source": docs["source"]}


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a balanced mixture as large as the collection, a row for each reading.

    Scarce branches are read up to four times; ``epoch`` counts the readings from 0.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    mixed = mix(docs, balanced_levels(docs), [FORM_WEIGHTS, LANGUAGE_WEIGHTS, {}])
    return (mixed.where(F.col("mix_epochs") > 0)
            .select("doc_id", text_form(F.col("text")).alias("domain"), "lang", "source", word_count(F.col("text")).alias("n_words"),
                    F.explode(F.sequence(F.lit(0), F.col("mix_epochs") - 1)).alias("epoch")))


def keep_balanced(docs: DataFrame, budget_share: float = 0.9, seed: int = 0) -> DataFrame:
    """The documents of a balanced mixture, each at most once, with all their columns.

    The tenth of all tokens that lies furthest above the target weights goes.
    """
    mixed = mix(docs, balanced_levels(docs), [FORM_WEIGHTS, LANGUAGE_WEIGHTS, {}], seed, budget_share, max_epochs=1)
    return mixed.where(F.col("mix_epochs") > 0).select(*(mixed[c] for c in docs.columns))
