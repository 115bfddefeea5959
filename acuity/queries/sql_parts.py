"""DuckDB SQL fragments shared by the `_SQL` statements. They do not depend on any other library code."""

LEVELS = "('normal', 'atenção', 'urgente')"
LEVEL_LIST = "['normal', 'atenção', 'urgente']"


def strip(text: str) -> str:
    return rf"regexp_replace({text}, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')"


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\pL\pN_]{{2,}}')"


def is_not_null_or_nan(expr: str) -> str:
    """Build a not-null, not-NaN predicate. DuckDB may optimize away `isnan` using Parquet statistics, which omit NaN."""
    return f"coalesce({expr}::VARCHAR NOT LIKE '%nan', false)"


def nan_to_null(expr: str) -> str:
    return f"CASE WHEN {is_not_null_or_nan(expr)} THEN {expr} END"


def level_at_threshold(threshold: str) -> str:
    return (
        f"CASE WHEN {nan_to_null('urgent_score')} >= {threshold} THEN 'urgente' "
        f"WHEN {nan_to_null('nonurgent_score')} >= {threshold} THEN 'normal' ELSE 'atenção' END"
    )


def term_occurrences(
    relation: str, tokens_expr: str = tokens("medical_abstract")
) -> str:
    """Build SQL returning (row_id, term, n_words) for each unigram and bigram occurrence in `relation`."""
    return f"""(
        WITH found AS (SELECT row_id, {tokens_expr} AS words FROM {relation}),
        kept AS (
            SELECT row_id, word, lead(word) OVER (PARTITION BY row_id ORDER BY i) AS next_word
            FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM found)
            WHERE word NOT IN (SELECT word FROM lexicon WHERE is_stop))
        SELECT row_id, word AS term, 1 AS n_words FROM kept
        UNION ALL SELECT row_id, word || ' ' || next_word, 2 FROM kept WHERE next_word IS NOT NULL)"""


def model_predictions(version: str, relation: str) -> str:
    """Build SQL returning row_id, the three class probabilities and predicted_level for each row of `relation`."""
    return f"""(
        WITH model AS (FROM model_terms WHERE model_version = '{version}'),
        sums AS (
            SELECT row_id, sum(x * w_normal) / sqrt(sum(x * x)) AS n, sum(x * w_atencao) / sqrt(sum(x * x)) AS a,
                   sum(x * w_urgente) / sqrt(sum(x * x)) AS u
            FROM (SELECT *, (1 + ln(times)) * idf AS x
                  FROM (SELECT row_id, term, count(*) AS times FROM {term_occurrences(relation)} GROUP BY ALL)
                  JOIN model USING (term))
            GROUP BY row_id),
        odds AS (
            SELECT row_id,
                   exp(coalesce(n, 0) + (SELECT w_normal FROM model WHERE term = '')) AS normal,
                   exp(coalesce(a, 0) + (SELECT w_atencao FROM model WHERE term = '')) AS atencao,
                   exp(coalesce(u, 0) + (SELECT w_urgente FROM model WHERE term = '')) AS urgente
            FROM {relation} LEFT JOIN sums USING (row_id))
        SELECT row_id, normal / (normal + atencao + urgente) AS prob_normal,
               atencao / (normal + atencao + urgente) AS prob_atencao,
               urgente / (normal + atencao + urgente) AS prob_urgente,
               CASE greatest(normal, atencao, urgente) WHEN atencao THEN 'atenção' WHEN normal THEN 'normal'
                   ELSE 'urgente' END AS predicted_level
        FROM odds)"""


def per_class_metrics(predictions: str, by: str) -> str:
    """Build SQL for precision, recall and F1 per group and class from (true_level, predicted_level) rows."""
    return f"""(
        SELECT {by}, class_name, count(*) FILTER (true_level = class_name) AS support,
               count(*) FILTER (predicted_level = class_name) AS predicted,
               count(*) FILTER (true_level = class_name AND predicted_level = class_name) AS hits,
               coalesce(hits / nullif(predicted, 0), 0) AS precision_score,
               coalesce(hits / nullif(support, 0), 0) AS recall_score,
               coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
        FROM (SELECT *, unnest({LEVEL_LIST}) AS class_name FROM {predictions})
        GROUP BY {by}, class_name)"""


def headline_metrics(predictions: str, by: str) -> str:
    return f"""(
        SELECT {by}, sum(support)::BIGINT AS n_samples, sum(hits) / sum(support) AS accuracy,
               avg(recall_score) FILTER (support > 0) AS balanced_accuracy,
               avg(precision_score) FILTER (support + predicted > 0) AS macro_precision,
               avg(recall_score) FILTER (support + predicted > 0) AS macro_recall,
               avg(f1_score) FILTER (support + predicted > 0) AS macro_f1,
               max(recall_score) FILTER (class_name = 'urgente') AS urgent_recall
        FROM {per_class_metrics(predictions, by)} GROUP BY {by})"""


def capped_histogram(query: str) -> str:
    """Build SQL for a 45-bin histogram of column `v` of `query`, capped at its 99th percentile."""
    return f"""
        WITH capped AS (SELECT least(v, floor(quantile_cont(v::DOUBLE, 0.99) OVER () + 1e-7)) AS v FROM ({query})),
        bins AS (
            SELECT unnest(range(45))::INT AS bin, min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
                   max(v) + if(min(v) = max(v), 0.5, 0) AS hi
            FROM capped HAVING count(*) > 0)
        SELECT bin, lo + bin * (hi - lo) / 45 AS lower_edge, lo + (bin + 1) * (hi - lo) / 45 AS upper_edge,
               (SELECT count(*) FROM capped WHERE least(floor(45 * (v - lo) / (hi - lo)), 44) = bin) AS n_rows
        FROM bins"""


def box_plot_stats(query: str, by: str) -> str:
    """Build SQL for the per-group quartiles and whiskers of column `v` of `query`."""
    return f"""
        SELECT {by}, count(*) AS n_rows, q[1] AS q1, q[2] AS q2, q[3] AS q3,
               least(q[1], min(v) FILTER (v >= q[1] - 1.5 * (q[3] - q[1]))) AS whisker_low,
               greatest(q[3], max(v) FILTER (v <= q[3] + 1.5 * (q[3] - q[1]))) AS whisker_high
        FROM (SELECT *, quantile_cont(v, [0.25, 0.5, 0.75]) OVER (PARTITION BY {by}) AS q FROM ({query}))
        GROUP BY {by}, q"""


def last_json_member(document: str, key: str) -> str:
    """Build SQL that extracts the JSON value of `key` from an object, using the last occurrence if duplicated."""
    return f"list_last(list_where(json_extract({document}, '$.*'), [k = '{key}' FOR k IN json_keys({document})]))"


def floor_time(ts: str, seconds: int) -> str:
    return f"time_bucket(INTERVAL {seconds} SECOND, make_timestamp(epoch_us({ts})))"


def ceil_time(ts: str, seconds: int) -> str:
    return f"time_bucket(INTERVAL {seconds} SECOND, make_timestamp(epoch_us({ts}) + {seconds * 1_000_000 - 1}))"
