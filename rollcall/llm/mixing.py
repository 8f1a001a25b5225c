"""Mix the sources of a corpus to target weights within a token budget.

The budget runs down a tree, such as domain, language and source. Every node
divides its tokens among its children by their weights. A child that has too
little, even when its documents are repeated, gives the rest to its siblings;
only what no sibling can take goes back up. Each leaf then takes documents in
a random order, epoch after epoch, until its tokens are spent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from rollcall.session import materialize

# The random order of a leaf is cut into so many stretches, of which only the one where the budget ends is sorted.
STRETCHES = 1024


def word_tokens(text: Column) -> Column:
    """Size of a text in words and marks, counted without a tokenizer; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]")), F.lit(0)).cast("long")


def divide(budget: float, children: Sequence[tuple[float, float]]) -> list[float]:
    """Divide a budget among (weight, capacity) children; shortages go to the siblings by weight.

    Children without weight get something only when those with weight are full.
    """
    given = [0.0] * len(children)
    open_ = [i for i, (_, capacity) in enumerate(children) if capacity > 0]
    while open_ and budget > 1e-9:
        weights = [max(children[i][0], 0.0) for i in open_]
        if not sum(weights):
            weights = [1.0] * len(open_)
        share = {i: budget * w / sum(weights) for i, w in zip(open_, weights)}
        full = [i for i in open_ if share[i] >= children[i][1] - given[i]]
        for i in full or open_:
            part = children[i][1] - given[i] if full else share[i]
            given[i] += part
            budget -= part
        if not full:
            break
        open_ = [i for i in open_ if i not in full]
    return given


def leaf_budgets(sizes: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float, epochs: int) -> dict[tuple, float]:
    """Tokens of every leaf of the tree.

    ``sizes`` has the tokens of each leaf, by its path from the root.
    ``weights`` may have a weight for any path or beginning of one; the others
    count 1.
    """

    def descend(path: tuple, tokens: float, leaves: list[tuple]) -> dict[tuple, float]:
        depth = len(path)
        if leaves == [path]:
            return {path: tokens}
        groups: dict[tuple, list[tuple]] = {}
        for leaf in leaves:
            groups.setdefault(leaf[:depth + 1], []).append(leaf)
        given = divide(tokens, [(weights.get(child, 1.0), epochs * sum(sizes[x] for x in below)) for child, below in groups.items()])
        return {leaf: n for (child, below), part in zip(groups.items(), given) for leaf, n in descend(child, part, below).items()}

    return descend((), budget, sorted(sizes, key=str)) if sizes else {}


def mix_sources(docs: DataFrame, levels: Sequence[Column], tokens: Column, weights: Mapping[tuple, float] | None = None,
                budget_share: float = 0.5, epochs: int = 2, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """Choose documents so that the tree's leaves have their share of the budget.

    ``levels`` are the columns of the tree from the top, ``tokens`` a document's size
    and ``budget_share`` the budget as a share of all tokens. Returns
    ``doc_id``, ``leaf`` (its path), ``n_tokens`` and ``times``, how often the document is taken
    (up to ``epochs``); documents that are not taken have no row. A leaf
    takes documents while the ones before them have not yet spent its budget,
    so it exceeds it by less than one document. A null in a level is a value of its
    own. Documents without tokens are never taken.
    """
    path = F.array(*[F.coalesce(c.cast("string"), F.lit("(none)")) for c in levels])
    rows = materialize(docs.select(F.col(id_column).alias("doc_id"), path.alias("leaf"), tokens.cast("long").alias("n_tokens"))
                       .where("n_tokens > 0"))
    sizes = {tuple(r.leaf): r.n for r in rows.groupBy("leaf").agg(F.sum("n_tokens").alias("n")).collect()}
    budgets = leaf_budgets(sizes, weights or {}, budget_share * sum(sizes.values()), epochs)
    if not budgets:
        return rows.select("doc_id", "leaf", "n_tokens", F.lit(0).alias("times"))
    # Whole epochs take every document; the rest of a leaf's budget is a beginning of one more epoch.
    plan = docs.sparkSession.createDataFrame(
        [(list(leaf), int(n // sizes[leaf]), float(n % sizes[leaf])) for leaf, n in budgets.items()],
        "leaf array<string>, whole int, rest double")
    place = F.xxhash64("doc_id", F.lit(seed), "whole")
    dealt = rows.join(plan, "leaf").withColumn("place", place).withColumn("stretch", F.pmod("place", F.lit(STRETCHES)))
    before = Window.partitionBy("leaf").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = (dealt.groupBy("leaf", "stretch").agg(F.sum("n_tokens").alias("size"))
                 .withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).select("leaf", "stretch", "size", "before"))
    dealt = dealt.join(stretches, ["leaf", "stretch"])
    inside = Window.partitionBy("leaf", "stretch").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    clear = F.col("before") + F.col("size") <= F.col("rest")
    whole = dealt.where(clear | (F.col("before") >= F.col("rest"))).withColumn("extra", clear.cast("int"))
    cut = dealt.where(~clear & (F.col("before") < F.col("rest"))).withColumn(
        "extra", (F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)) < F.col("rest")).cast("int"))
    return (whole.unionByName(cut).withColumn("times", F.col("whole") + F.col("extra")).where("times > 0")
            .select("doc_id", "leaf", "n_tokens", "times"))


# Weights of the top levels for a general corpus: longer texts count for more, English for half of all tokens.
FORM_WEIGHTS = {"note": 1.0, "article": 3.0, "long": 2.0}
LANGUAGE_WEIGHTS = {"en": 3.0}


def document_tree(text_column: str = "text") -> tuple[list[Column], dict[tuple, float]]:
    """Levels and weights for documents that have a language and a source; their length stands for a domain."""
    size = F.length(text_column)
    form = F.when(size < 1000, "note").when(size < 10000, "article").otherwise("long")
    weights: dict[tuple, float] = {(form_,): w for form_, w in FORM_WEIGHTS.items()}
    weights |= {(form_, lang): w for form_ in FORM_WEIGHTS for lang, w in LANGUAGE_WEIGHTS.items()}
    return [form, F.col("lang"), F.col("source")], weights


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """Mix documents over form, language and source to the general weights."""
    levels, weights = document_tree()
    return mix_sources(docs, levels, word_tokens(F.col("text")), weights, **options)
