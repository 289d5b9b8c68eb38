"""Text quality classifier based on a small set of interpretable rules (RuleFit).

See Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). A forest of shallow trees
is trained on text statistics, and every path from a root becomes a rule: a conjunction of threshold
conditions. Lasso logistic regression selects a sparse subset of the rules. Statistics and rules
both compile to column expressions, so scoring is a single scan with no shuffle or Python worker.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    exp,
    expr,
    get,
    greatest,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from logsieve.execution import compute_once, materialize_lookup, materialize
from logsieve.llm.texts import integer_divide, text_or_empty

THRESHOLD = 0.7
TRAINING_ROWS = 20_000

# Distinct words are counted per passage; otherwise every long text would look repetitive.
PASSAGE_WORDS = 100

# (statistic name, "<=" or ">", threshold)
Condition = tuple[str, str, float]

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True)
class Rule:
    """Adds ``weight`` to the log odds of a text that meets all ``conditions``."""

    conditions: tuple[Condition, ...]
    weight: float = 1.0

    def sql(self) -> str:
        """Return SQL for this rule's log-odds term, over the columns of :func:`with_statistics`."""
        predicates = (
            f"statistics.{name} {op} {threshold!r}D"
            for name, op, threshold in self.conditions
        )
        return f"IF({' AND '.join(predicates)}, {self.weight!r}D, 0D)"


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model over rules."""

    intercept: float
    rules: tuple[Rule, ...] = ()

    def probability(self) -> Column:
        """Return the predicted probability as a single column expression."""
        log_odds = sum((expr(rule.sql()) for rule in self.rules), lit(self.intercept))
        return 1 / (1 + exp(-log_odds))

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and a ``score`` from 0 to 1 based only on its full text.

        Null text is scored as an empty string. Duplicate rows and rows with a null id are each
        scored, and empty input returns no rows.
        """
        stats_df = with_statistics(documents.select("doc_id", "text"))
        return stats_df.select("row.doc_id", self.probability().alias("score"))

    def keep(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return rows scoring at least ``threshold``, preserving all columns regardless of name."""
        return (
            with_statistics(documents)
            .filter(self.probability() >= threshold)
            .select("row.*")
        )


def with_statistics(documents: DataFrame) -> DataFrame:
    """Return each input ``row`` as a struct with its text ``statistics``. Needs no word lists."""
    text = text_or_empty()
    tokenized = documents.select(
        struct("*").alias("row"),
        F.length(text).alias("length"),
        array_remove(split(text, r"\s+"), "").alias("words"),
        array_remove(split(text, "\n"), "").alias("lines"),
        # Prose is mostly lowercase letters and spaces, so strip them before counting other classes.
        regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", "").alias("marks"),
    )
    length = col("length")
    n_words = size("words")
    n_lines = size("lines")

    def count_chars(character_class: str) -> Column:
        return F.length("marks") - F.length(
            regexp_replace("marks", f"[{character_class}]+", "")
        )

    adjacent_repeats = F.filter(
        "words", lambda word, index: word == get("words", index + 1)
    )
    passage_word_hashes = transform(
        "words",
        lambda word, index: xxhash64(word, integer_divide(index, PASSAGE_WORDS)),
    )
    ratios = {
        "characters": (length, lit(1)),
        "word_length": (length, n_words),
        "line_words": (n_words, n_lines),
        "capitals": (count_chars(r"\p{Lu}"), length),
        "digits": (count_chars(r"\p{N}"), length),
        "symbols": (count_chars(r"^\p{L}\p{N}.,;:?'"), length),
        "punctuation": (count_chars(".,;:?"), n_words),
        "short_words": (
            size(F.filter("words", lambda word: F.length(word) <= 3)),
            n_words,
        ),
        "distinct_words": (size(array_distinct(passage_word_hashes)), n_words),
        "echoed_words": (size(adjacent_repeats), n_words),
        "distinct_lines": (size(array_distinct("lines")), n_lines),
        "finished_lines": (
            size(F.filter("lines", lambda line: line.endswith("."))),
            n_lines,
        ),
    }
    stat_cols = (
        (numerator / greatest(denominator, lit(1))).alias(name)
        for name, (numerator, denominator) in ratios.items()
    )
    return compute_once(tokenized, statistics=struct(*stat_cols)).select(
        "row", "statistics"
    )


def fit_rules(
    documents: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    n_trees: int = 24,
    max_depth: int = 3,
    penalty: float = 0.1,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model that predicts ``labels.quality`` (0 or 1) from text, joining on ``doc_id``.

    Up to ``training_rows`` examples are sampled by hash in a deterministic order, so the model does
    not depend on the cluster. The L1 regularization strength is ``penalty / sqrt(n_examples)``.

    Labels that are null, not 0 or 1, or have no matching document are dropped. Duplicate rows count
    once, and conflicting labels are both kept. Single-class training data gives a constant model,
    and an empty training set gives a model that accepts every text.
    """
    examples = _sample_training_examples(documents, labels, training_rows, seed)
    n_examples, n_positive = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_positive in (0, n_examples):
        return RuleEnsemble(math.inf if n_positive == n_examples else -math.inf)

    feature_names = examples.schema["statistics"].dataType.names
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=3,
        seed=seed,
    ).fit(
        _assemble_features(examples, [f"statistics.{name}" for name in feature_names])
    )
    paths = sorted(
        {
            path
            for tree in forest.trees
            for path in _parse_tree_paths(tree.toDebugString, feature_names)
        }
    )
    if not paths:
        return RuleEnsemble(math.log(n_positive / (n_examples - n_positive)))

    # Without standardization, low-support rules need stronger evidence than broad ones.
    lasso = LogisticRegression(
        elasticNetParam=1.0,
        regParam=penalty / math.sqrt(n_examples),
        standardization=False,
        tol=1e-5,
    ).fit(_assemble_features(examples, [Rule(path).sql() for path in paths]))
    weighted_paths = zip(paths, lasso.coefficients.toArray().tolist())
    rules = (Rule(path, weight) for path, weight in weighted_paths if weight)
    return RuleEnsemble(
        lasso.intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    valid_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = valid_labels.orderBy(xxhash64(lit(seed), "doc_id", "quality")).limit(
        max_rows
    )
    labelled = with_statistics(
        documents.select("doc_id", "text").join(materialize_lookup(sample), "doc_id")
    )
    examples = labelled.select(
        "row.doc_id", col("row.quality").alias("label"), "statistics"
    )
    return materialize(
        examples.distinct().orderBy(xxhash64(*examples.columns)).limit(max_rows)
    )


def _assemble_features(examples: DataFrame, expressions: list[str]) -> DataFrame:
    features = array_to_vector(expr(f"array({', '.join(expressions)})"))
    return materialize(examples.select("label", features.alias("features")))


def _parse_tree_paths(
    debug_string: str, feature_names: list[str]
) -> Iterator[tuple[Condition, ...]]:
    """Yield each node's path conditions from a tree's debug string, using indentation as depth."""
    path: dict[int, Condition] = {}
    for indent, feature_index, op, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = feature_names[int(feature_index)], op, float(threshold)
        # For the same feature and operator, the deeper split has the tighter threshold.
        tightest = {condition[:2]: condition for condition in path.values()}
        yield tuple(sorted(tightest.values()))
