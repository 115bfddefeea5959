"""Incrementally update the labeled table from a stream of raw abstracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from acuity.functions.sql import exprs
from acuity.models.teacher import Teacher
from acuity.operators.corpus import (
    with_condition_name,
    format_provenance,
    find_unmatched_rows,
    with_text_key,
)
from acuity.operators.frames import cached, get_parallelism, union_all
from acuity.operators.labeling import label_texts
from acuity.settings import LabelingSettings
from acuity.sources.tables import LABELED_COLUMNS, LABELED_TYPES, SCHEMAS
from acuity.streaming.bucketed_table import BucketedTable
from acuity.streaming.following import deduplicate_stream, start_foreach_batch
from acuity.streaming.live_table import SegmentedTable

# Columns computed once, on a text's first occurrence: all labeled columns except provenance.
SCORED_COLUMNS = [name for name in LABELED_COLUMNS if not name.startswith("original_")]

STORED_TYPES = {
    "text_key": "binary",
    "conditions": "array<struct<condition_label: bigint, condition_name: string>>",
    "sources": "array<string>",
    **{name: LABELED_TYPES[name] for name in SCORED_COLUMNS},
}

# Texts are large, so compaction is infrequent: each is rewritten at most three times, and readers open fewer than 100
# folders for the first 100,000 micro-batches.
FOLD_SPANS = (1, 32, 1024, 32768)


class StreamingLabeler:
    """Labels each new text once and merges later occurrences into its provenance.

    The state store tracks each text's hash and provenance, so a micro-batch needs no lookup against the table.
    New texts are stored with their scores; known texts add a row containing only the new provenance. The table is
    bucketed by text hash, so any number of these rows can be merged without a shuffle. `n_buckets` defaults to the
    session's shuffle partition count. It is fixed by the first batch, so choose it for the table's final size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        conditions: DataFrame,
        teacher: Teacher,
        settings: LabelingSettings = LabelingSettings(),
        n_buckets: int | None = None,
    ) -> None:
        self.folder = folder
        self.conditions = conditions
        self.teacher = teacher
        self.settings = settings
        self.texts = BucketedTable(
            spark,
            f"{folder}/texts",
            ", ".join(map(" ".join, STORED_TYPES.items())),
            _merge_provenance,
            fold_spans=FOLD_SPANS,
            key="text_key",
            n_buckets=n_buckets or get_parallelism(spark),
        )
        quarantine_schema = f"{SCHEMAS['raw_abstracts']}, reason string"
        self.quarantine = SegmentedTable(
            spark,
            f"{folder}/quarantine",
            quarantine_schema,
            lambda rows: rows,
            fold_spans=FOLD_SPANS,
        )

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        new_facts = deduplicate_stream(
            self._facts(raw_df),
            ["fact", "text_key", "row_id", "source_file", "condition_label"],
        )
        return start_foreach_batch(new_facts, self._upsert, self.folder, interval)

    def read(self) -> DataFrame:
        """Return the labeled table, equivalent to the batch job's output for all rows ingested so far."""
        return format_provenance(self.texts.read()).selectExpr(*LABELED_COLUMNS)

    def _facts(self, raw_df: DataFrame) -> DataFrame:
        """Emit an `unlisted` fact per unknown-condition row, and `text` and `sighting` facts for other non-empty rows."""
        rows = with_text_key(
            with_condition_name(raw_df, self.conditions).withColumn(
                "as_sent", col("medical_abstract")
            )
        )
        facts_expr = "if(condition_name IS NULL, array('unlisted'), if(as_sent != '', array('text', 'sighting'), array()))"
        return rows.selectExpr("*", f"explode({facts_expr}) AS fact").selectExpr(
            "fact",
            "text_key",
            "if(fact = 'unlisted', row_id, NULL) AS row_id",
            *(
                f"if(fact = 'text', NULL, {x}) AS {x}"
                for x in ("source_file", "condition_label", "condition_name")
            ),
            "CASE fact WHEN 'text' THEN medical_abstract WHEN 'unlisted' THEN as_sent END AS medical_abstract",
        )

    def _upsert(self, new_facts: DataFrame, batch_id: int) -> None:
        with cached(new_facts):
            # Force full evaluation so the state store advances even if the batch is already committed.
            new_facts.count()
            unmatched_df = new_facts.where("fact = 'unlisted'").drop(
                "fact", "text_key", "condition_name"
            )
            self.quarantine.commit(
                batch_id, find_unmatched_rows(unmatched_df, self.conditions)
            )
            if not self.texts.has(batch_id):
                self.texts.commit(
                    batch_id, self._changes(new_facts.where("fact != 'unlisted'"))
                )

    def _changes(self, facts: DataFrame) -> DataFrame:
        agg_exprs = exprs(
            "collect_set(struct(condition_label, condition_name)) FILTER (WHERE fact = 'sighting') AS conditions",
            "collect_set(source_file) AS sources",
            "bool_or(fact = 'text') AS is_new",
            "any_value(medical_abstract, true) AS medical_abstract",
        )
        texts = self.texts.by_bucket(facts).groupBy("text_key").agg(*agg_exprs)
        scored_df = label_texts(
            texts.where("is_new"), self.teacher, self.settings
        ).select(*STORED_TYPES)
        return union_all(
            [
                scored_df,
                texts.where("NOT is_new").select("text_key", "conditions", "sources"),
            ]
        )


def _merge_provenance(rows: DataFrame) -> DataFrame:
    """Merge each text's single scored row with its provenance rows, of which there are at most conditions x sources."""
    provenance_exprs = (
        f"array_distinct(flatten(collect_list({name}))) AS {name}"
        for name in ("conditions", "sources")
    )
    score_exprs = (f"any_value({name}, true) AS {name}" for name in SCORED_COLUMNS)
    return rows.groupBy("text_key").agg(*exprs(*provenance_exprs, *score_exprs))
