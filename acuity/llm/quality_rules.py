"""Heuristic quality filters with a statistical bound on false rejections, implemented in pure Spark SQL.

Two fixed base rules run first: too few words, and too many words in repeated windows. Cutoffs for the other rules are
calibrated per stratum on labelled documents that were held out from rule design. With probability 1 - `doubt`,
simultaneously across all strata, these rules together reject at most `max_false_rejection` of the good documents that
pass the base rules.

Derivation: n good documents partition the population into n + 1 statistically equivalent blocks (Wilks 1941, Tukey
1947). A cutoff with j good documents beyond it rejects within j + 1 blocks, and K blocks cover more than a fraction p
of the population with probability P(Binomial(n, p) < K). This exact tail probability must stay below `doubt` divided
by the number of strata (Bonferroni correction). The K blocks are allocated to the rules round-robin, so a stratum with
few labels still gets the first rules. Any cutoff within a rule's budget satisfies the bound, and the one that
misclassifies the fewest labelled documents is selected.

Edge cases: a null or empty text has no words and fails the base rules. Null is treated as its own stratum. A stratum
with too few good labels for the guarantee gets no cutoffs, so only the base rules apply to it. Every row is evaluated,
even if its id is null, and a labelled id counts once even if its row is duplicated. There is no length limit, other
columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from acuity.functions.sql import array, inline_rows, literal
from acuity.llm.documents import select_key_and_text, resolve_quality_labels
from acuity.llm.storage import TableStore
from acuity.operators.frames import broadcast_if_small

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# Each rule scores a document from 0 to 1, and a higher score is worse. The broadest rules come first.
RULES = {
    "non_letters": "n_non_letters / word_chars",
    "capitals": "n_capitals / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
    "symbols": "n_symbols / word_chars",
    "short_words": "n_words / word_chars",
    "long_words": "1 - n_words / word_chars",
}

# Cutoffs are multiples of 1 / SCORE_GRID_STEPS, so a stratum of any size reduces to a fixed-size histogram per rule.
SCORE_GRID_STEPS = 1000
_GRID_SCORES_SQL = array(
    f"struct('{rule}' AS rule, ceil({SCORE_GRID_STEPS} * ({score})) AS step)"
    for rule, score in RULES.items()
)


@dataclass(frozen=True)
class RiskLimit:
    max_false_rejection: float = 0.05
    doubt: float = 0.05

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.doubt < 1):
            raise ValueError(
                "max_false_rejection and doubt must lie strictly between 0 and 1"
            )


def evaluate_quality_rules(
    docs: DataFrame, labels: DataFrame, stratum: str, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Compute metrics for all documents, calibrate cutoffs on the labelled ones, and add `failed_rules` and `kept`."""
    store = TableStore.lasting(docs.sparkSession, "quality-rules")
    metrics = store.put("measures", compute_quality_metrics(docs, stratum))
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, labels, limit))


def compute_quality_metrics(docs: DataFrame, stratum: str) -> DataFrame:
    """Return `doc_id`, `stratum`, the counts used by the rules, and `base_failed` for each row, without a shuffle.

    `n_repeat_words` counts the words covered by a window that occurs more than once in the text. Windows are compared
    by 64-bit hash, and are sorted to locate the repeats only for texts that contain any.
    """
    window_words = ", ".join(f"words[i + {offset}]" for offset in range(WINDOW_WORDS))
    derived_columns = {
        "words": r"regexp_extract_all(text, '\\S+', 0)",
        "lines": r"filter(split(text, '\n'), line -> line RLIKE '\\S')",
        "letters": "concat_ws('', words)",
        "starts": f"if(size(words) < {WINDOW_WORDS}, array(), sequence(0, size(words) - {WINDOW_WORDS}))",
        "hashes": f"transform(starts, i -> xxhash64({window_words}))",
        "sorted": "if(size(array_distinct(hashes)) = size(hashes), array(), sort_array(arrays_zip(hashes, starts)))",
        "repeats": "sort_array(filter(sorted, (w, i) -> w.hashes = get(sorted, i - 1).hashes "
        "OR w.hashes = get(sorted, i + 1).hashes).starts)",
    }
    df = select_key_and_text(docs, col(stratum).cast("string").alias("stratum"))
    for name, expression in derived_columns.items():
        df = df.withColumn(name, expr(expression))
    newly_covered = f"transform(repeats, (start, i) -> least({WINDOW_WORDS}, start - get(repeats, i - 1)))"
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(letters)",
        "n_symbols": _count_chars_sql("[#*$%&|<>]"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"aggregate({newly_covered}, 0, (total, n) -> total + n)",
        "n_lines": "size(lines)",
        "n_capitals": _count_chars_sql(r"\p{Lu}"),
        "n_non_letters": _count_chars_sql(r"\P{L}"),
    }
    # Use a generator expression to block predicate pushdown, which would re-extract the words for every window.
    metrics_sql = inline_rows(
        [{name: f"bigint({count_sql})" for name, count_sql in count_exprs.items()}]
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return df.selectExpr("doc_id", "stratum", metrics_sql).withColumn(
        "base_failed", expr(base_failed)
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, limit: RiskLimit = RiskLimit()
) -> DataFrame:
    """Return the maximum allowed score (`cutoff`) per `stratum` and `rule`, with counts of rejected labelled documents.

    A rule is omitted for a stratum if no cutoff within its budget rejects more bad documents than good ones.
    """
    holdout = (
        metrics.where("NOT base_failed")
        .selectExpr("doc_id", f"struct(stratum, {_GRID_SCORES_SQL} AS steps) AS scored")
        .join(resolve_quality_labels(labels), "doc_id")
        .groupBy("doc_id", "good")
        .agg(F.min("scored").alias("scored"))
    )
    counts = TableStore.lasting(metrics.sparkSession, "rule-calibration").put(
        "counts",
        holdout.selectExpr(
            "struct(scored.stratum) AS group", "good", "inline(scored.steps)"
        )
        .groupBy("group", "rule", "step")
        .agg(expr("count_if(good) AS n_good"), expr("count_if(NOT good) AS n_bad")),
    )
    strata = counts.groupBy("group").agg(expr(f"sum(n_good) div {len(RULES)} AS n"))
    budgets = add_rejection_budgets(
        strata, limit.max_false_rejection, limit.doubt / max(strata.count(), 1)
    )
    step_desc_window = "OVER (PARTITION BY group, rule ORDER BY step DESC)"
    # A candidate rejects one grid step and all higher ones. Its cutoff is midway to the next lower observed step.
    candidates = counts.selectExpr(
        "group",
        "rule",
        f"((step + lead(step) {step_desc_window}) div 2) / {SCORE_GRID_STEPS} AS cutoff",
        f"sum(n_good) {step_desc_window} AS good_rejected",
        f"sum(n_bad) {step_desc_window} AS bad_rejected",
    )
    rule_position = f"array_position({array(map(literal, RULES))}, rule)"
    rule_budget = f"(blocks + {len(RULES)} - {rule_position}) div {len(RULES)}"
    best_candidate = "max_by(struct(cutoff, n AS n_good, good_rejected, bad_rejected), (bad_rejected - good_rejected, cutoff))"
    return (
        candidates.join(budgets, "group")
        .where(
            f"cutoff IS NOT NULL AND good_rejected < {rule_budget} AND bad_rejected > good_rejected"
        )
        .groupBy("group", "rule")
        .agg(expr(f"{best_candidate} AS best"))
        .select("group.stratum", "rule", "best.*")
    )


def add_rejection_budgets(strata: DataFrame, rate: float, alpha: float) -> DataFrame:
    """Add `blocks` to each (`group`, `n`): the largest value for which P(Binomial(n, rate) < blocks) <= alpha.

    Binomial terms are computed from the ratios of consecutive terms. Terms far from the mean are omitted and sum to
    less than 1e-30.
    """
    half_width = f"(12 * sqrt(n * {rate}D) + 60)"
    cumulative_window = "OVER (PARTITION BY group ORDER BY k)"
    return (
        strata.selectExpr(
            "*", f"greatest(0L, floor(n * {rate}D - {half_width})) AS lowest"
        )
        .selectExpr(
            "*",
            f"explode(sequence(lowest, least(n, ceil(n * {rate}D + {half_width})))) AS k",
        )
        .selectExpr(
            "*",
            f"sum(if(k = lowest, 0D, ln((n - k + 1) / k * {rate / (1 - rate)}D))) {cumulative_window} AS log_term",
        )
        .selectExpr(
            "*", "exp(log_term - max(log_term) OVER (PARTITION BY group)) AS term"
        )
        .selectExpr(
            "*",
            f"sum(term) {cumulative_window} / sum(term) OVER (PARTITION BY group) AS tail",
        )
        .groupBy("group", "n")
        .agg(expr(f"min(k) FILTER (WHERE tail > {alpha}D) AS blocks"))
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `failed_rules` and `kept`. Calibrated rules are skipped for documents that fail the base rules."""
    by_stratum = cutoffs.groupBy(struct("stratum").alias("group")).agg(
        expr(
            f"map_from_entries(collect_list((rule, round(cutoff * {SCORE_GRID_STEPS})))) AS last_step"
        )
    )
    cutoff_lookup = TableStore.lasting(metrics.sparkSession, "rule-cutoffs").put(
        "by_stratum", by_stratum
    )
    failed_rules = (
        f"filter({_GRID_SCORES_SQL}, score -> score.step > last_step[score.rule]).rule"
    )
    return (
        metrics.withColumn("group", struct("stratum"))
        .join(broadcast_if_small(cutoff_lookup), "group", "left")
        .selectExpr(
            "* EXCEPT (group, last_step)",
            f"if(base_failed, array(), {failed_rules}) AS failed_rules",
        )
        .selectExpr("*", "NOT base_failed AND size(failed_rules) = 0 AS kept")
    )


def _count_chars_sql(character_class: str) -> str:
    return (
        f"length(letters) - length(regexp_replace(letters, r'{character_class}+', ''))"
    )
