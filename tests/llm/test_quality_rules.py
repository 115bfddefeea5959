import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from pyspark.sql.functions import expr

from acuity.llm import queries
from acuity.llm.quality_rules import (
    RiskLimit,
    add_rejection_budgets,
    calibrate_cutoffs,
    evaluate_quality_rules,
    compute_quality_metrics,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    get_executed_plan,
    make_empty_documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import make_df, records

LABELS_SCHEMA = "doc_id bigint, quality int"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force_without_python_udfs_or_shuffle(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "b\n",
        "😀#",
        "\r",
        "\v",
        "\xa0",
        "$<|> ",
        "\x1c",
        "\n\n",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=size)) for size in range(120)),
    ]
    texts += [
        f"1 2 3 4 5 {generate_text(0, n_filler_words)} 1 2 3 4 5"
        for n_filler_words in (39, 40)
    ]
    metrics = compute_quality_metrics(
        make_df(spark, "doc_id bigint, text string", enumerate(texts)), stratum="doc_id"
    )
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in records(metrics)] == [
        *map(brute_force, texts)
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(metrics))


def test_rejection_budgets_match_exact_binomial_quantiles(spark):
    sizes = [0, 1, 89, 90, 300, 2000]
    rate = Fraction(1, 20)
    alpha = Fraction(1, 100)
    strata = make_df(spark, "group bigint, n bigint", [*zip(sizes, sizes), (-1, 10**8)])
    budgets = collect_by_id(
        add_rejection_budgets(strata, float(rate), float(alpha)), "n"
    )
    for n in sizes:
        cdf = accumulate(
            math.comb(n, k) * rate**k * (1 - rate) ** (n - k)
            for k in range(n // 10 + 1)
        )
        assert budgets[n]["blocks"] == sum(probability <= alpha for probability in cdf)
    assert abs(budgets[10**8]["blocks"] - (5e6 - 2.32635 * math.sqrt(4.75e6))) < 3


def test_false_rejection_rate_is_bounded_per_stratum_with_overlapping_classes(spark):
    # Good documents have uniformly distributed symbol and capital ratios, so the true false rejection rate is known for any cutoffs.
    labels = spark.range(40_000).selectExpr(
        "id AS doc_id", "string(id div 2 % 20) AS stratum", "int(id % 2) AS quality"
    )
    count_exprs = [
        f"1000 * pow(rand({seed}), if(quality = 1, 1, 0.2))" for seed in (1, 100)
    ]
    metrics = labels.selectExpr(
        "*",
        f"{count_exprs[0]} AS n_symbols",
        f"{count_exprs[1]} AS n_capitals",
        *(
            "1000 AS word_chars",
            "200 AS n_words",
            "9 AS n_lines",
            "0 AS n_dup_lines",
            "0 AS n_non_letters",
        ),
        "false AS base_failed",
    )
    cutoffs = records(
        calibrate_cutoffs(metrics, labels, RiskLimit(max_false_rejection=0.1))
    )
    assert Counter(row["rule"] for row in cutoffs) == {"symbols": 20, "capitals": 20}
    for stratum in map(str, range(20)):
        assert (
            0.9
            <= math.prod(row["cutoff"] for row in cutoffs if row["stratum"] == stratum)
            < 1
        )


def test_rejects_low_quality_documents_only_in_strata_with_enough_labels(spark):
    # Every tenth text is deliberately corrupted, and the first 100 are unlabelled. With three strata, a rejection
    # budget of one block requires 80 positive labels: the second stratum has 90 and the third has 79.
    texts = [
        generate_text(i, 40).replace(" ", " " if i % 10 else "### ") for i in range(788)
    ]
    stratum = expr(
        "CASE WHEN doc_id >= 700 THEN 'rarest' WHEN doc_id >= 600 THEN 'rare' END"
    )
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [(i, int(i % 10 > 0)) for i in range(100, 788)] * 2 + [(None, 1), (0, None)],
    )
    results = collect_by_id(
        evaluate_quality_rules(
            documents(spark, texts).withColumn("lang", stratum), labels, "lang"
        )
    )
    assert [i for i in range(788) if not results[i]["kept"]] == list(range(0, 700, 10))
    assert "symbols" in results[0]["failed_rules"] and results[600]["failed_rules"] == [
        "non_letters"
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = records(
        evaluate_quality_rules(
            make_edge_case_documents(spark),
            make_df(spark, LABELS_SCHEMA, [(2, 1), (4, 0)]),
            "lang",
        )
    )
    assert len(rows) == 14 and Counter(
        row["doc_id"] for row in rows if not row["kept"]
    ) == Counter([4, 5, 6, None])
    assert not records(
        evaluate_quality_rules(
            make_empty_documents(spark), make_df(spark, LABELS_SCHEMA, []), "lang"
        )
    )


def test_query_matches_brute_force(spark, small_tables):
    results = collect_by_id(queries.rule_verdicts(spark, small_tables))
    for doc in records(spark.read.parquet(f"{small_tables}/documents.parquet")):
        row = results[doc["doc_id"]]
        assert tuple(row[name] for name in COUNT_COLUMNS) == brute_force(doc["text"])
        assert not (row["kept"] and row["base_failed"])
