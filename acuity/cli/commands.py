"""CLI command handlers. Each reads its inputs, runs a job, and returns the job's report, if any."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from acuity.functions.terms import Analyzer
from acuity.functions.text import is_blank
from acuity.levels import PROBABILITY_COLUMNS
from acuity.models import portable
from acuity.models.classifier import Classifier, TextClassifier, probability_map
from acuity.models.pretrained import onnx_teacher, transformers_teacher
from acuity.models.teacher import Teacher, build_lexicon_teacher
from acuity.operators.datasets import REQUIRED_COLUMNS, filter_splits
from acuity.plans import (
    deployment,
    evaluation,
    ingest,
    labeling,
    reports,
    retraining,
    splitting,
    training,
    tuning,
)
from acuity.plans.cross_validation import run_cross_validation
from acuity.plans.releases import MODEL_FILE, ReleaseRegistry
from acuity.queries.catalog import all_queries
from acuity.settings import Settings
from acuity.sources import files
from acuity.sources.inputs import read_input, read_labeled, write_output
from acuity.sources.lexicon import Lexicon, load_lexicon
from acuity.sources.tables import (
    LABELED_COLUMNS,
    SCHEMAS,
    require_columns,
    stream_files,
)
from acuity.streaming.labeling import StreamingLabeler
from acuity.streaming.monitoring import (
    LatestMetricSamples,
    RequestRates,
    ServiceCounters,
)
from acuity.streaming.serving import PredictionService

Report = dict[str, Any] | list[Any]

# Subject -> (report builder, input schema name, required columns or None for all).
INSPECTIONS = {
    "labels": (reports.label_reports, "labeled_abstracts", LABELED_COLUMNS),
    "splits": (reports.split_reports, "split_abstracts", ("split", *REQUIRED_COLUMNS)),
    "service": (reports.service_reports, "request_log", None),
}

# Monitoring table -> (streaming job class, input schema name).
MONITORS = {
    "counters": (ServiceCounters, "request_log"),
    "rates": (RequestRates, "request_log"),
    "scrapes": (LatestMetricSamples, "counter_scrapes"),
}


@dataclass(frozen=True)
class Commands:
    """Command handlers, with one public method per CLI subcommand."""

    spark: SparkSession
    settings: Settings
    options: Namespace

    def ingest(self) -> Report:
        sources = ingest.CorpusFiles(
            {"train": self.options.train, "test": self.options.test},
            self.options.labels,
        )
        return {
            "n_rows": ingest.ingest_corpus(
                self.spark, sources, self.options.output
            ).count()
        }

    def explore(self) -> Report:
        conditions_df = self._read(self.options.conditions, "condition_names")
        corpus_reports = reports.build_corpus_reports(
            self._corpus(), conditions_df, self._stop_words()
        )
        return reports.write_reports(corpus_reports, self.options.output)

    def inspect(self) -> Report:
        build_reports, schema_name, required = INSPECTIONS[self.options.subject]
        return reports.write_reports(
            build_reports(self._read(self.options.input, schema_name, required)),
            self.options.output,
        )

    def convert(self) -> None:
        write_output(
            self._read(self.options.input, "labeled_abstracts", required=()),
            self.options.output,
        )

    def pilot(self) -> None:
        settings = replace(self.settings.labeling, max_length=self.options.max_length)
        labeling.run_pilot(
            self._corpus(),
            self._teacher(),
            self.options.output,
            settings,
            self.options.size,
        ).show()

    def label(self) -> Report:
        report = labeling.run_labeling(
            self._corpus(),
            self._read(self.options.conditions, "condition_names"),
            self._teacher(),
            labeling.LabelingFolder(self.options.output),
            self.settings.labeling,
            resume=self.options.resume,
            limit=self.options.limit,
            checkpoint_every=self.options.checkpoint_every,
            budget_seconds=self.options.budget_seconds,
        )
        return asdict(report)

    def import_checkpoint(self) -> None:
        labeled_df = self._read(
            self.options.input, "labeled_abstracts", required=LABELED_COLUMNS
        )
        labeling.import_checkpoint(
            labeled_df, labeling.LabelingFolder(self.options.output)
        )

    def relabel(self) -> Report:
        scored_df = read_labeled(self.spark, self.options.input, required=())
        levels_only = self.options.levels_only
        relabeled_df = labeling.run_relabeling(
            scored_df, self.options.threshold, self.options.output, levels_only
        )
        change_aggs = [] if levels_only else ["count_if(changed) AS n_changed"]
        return (
            relabeled_df.selectExpr("count(*) AS n_rows", *change_aggs).first().asDict()
        )

    def split(self) -> Report:
        folder = (
            labeling.LabelingFolder(self.options.labeling)
            if self.options.labeling
            else None
        )
        labeled_df = splitting.resolve_labeled_input(
            self.spark, self.options.input, folder
        )
        return splitting.run_split(
            labeled_df, self.options.output, self.settings.split
        ).counts

    def train(self) -> Report:
        report = training.run_training(
            self._one_split("train"),
            self._stop_words(),
            self.options.output,
            self.settings,
            self.options.version,
        )
        return asdict(report)

    def train_network(self) -> Report:
        fit = training.run_network_training(
            self._all_splits(), self._stop_words(), self.options.output, self.settings
        )
        return {
            "n_passes": len(fit.passes),
            "best_pass": fit.best_pass,
            **fit.passes[fit.best_pass - 1]._asdict(),
        }

    def compare_models(self) -> Report:
        candidates = training.compare_candidates(
            self._all_splits(),
            self._stop_words(),
            self.options.output,
            self.settings,
            self.options.version,
        )
        return [asdict(candidate) for candidate in candidates]

    def tune(self) -> Report:
        grid = self.options.max_features, self.options.c
        trials = tuning.run_tuning(
            self._all_splits(),
            self._stop_words(),
            self.options.output,
            *grid,
            self.settings,
        )
        return [asdict(trial) for trial in trials]

    def cross_validate(self) -> Report:
        fold_args = self.options.folds, self.options.seed
        train_df = self._one_split("train")
        stop_words = self._stop_words()
        return asdict(
            run_cross_validation(
                train_df, stop_words, self.options.output, *fold_args, self.settings
            )[1]
        )

    def evaluate(self) -> Report:
        split = self.options.split
        output_dir = self.options.output
        evaluation.run_evaluation(
            self._model(self.options.model), self._one_split(split), [split], output_dir
        )
        return files.read_json(
            self.spark, evaluation.metric_report_path(output_dir, split)
        )

    def gate(self) -> Report:
        report = evaluation.write_gate_report(
            self.spark, self.options.metrics, self.options.output, self.settings.gate
        )
        evaluation.require_approval(report)
        return report

    def retrain(self) -> Report:
        result = retraining.run_retraining(
            self.spark,
            self.options.input,
            self._stop_words(),
            self.options.output,
            self.settings,
            version=self.options.version,
            force=self.options.force,
            stop_after=self.options.stop_after,
            urgent_probe=self.options.urgent_probe,
        )
        if "quality_gate" in result.stages:
            evaluation.require_approval(result.stages["quality_gate"].summary)
        if result.deployment:
            result.deployment.require_promotion()
        return asdict(result)

    def deploy(self) -> Report:
        registry = ReleaseRegistry(self.spark, self.options.releases)
        validation_df = self._one_split("validation")
        attempt = deployment.run_deployment(
            self.options.model, validation_df, registry, self.options.urgent_probe
        )
        attempt.require_promotion()
        return asdict(attempt)

    def recover(self) -> Report:
        registry = ReleaseRegistry(self.spark, self.options.releases)
        recovered = deployment.recover_crashed_deployment(
            self._one_split("validation"), registry
        )
        integrity_errors = [
            error for error in map(registry.damage, registry.history()) if error
        ]
        return {
            "finished": recovered and asdict(recovered),
            "damaged": integrity_errors,
            "in_service": registry.current(),
        }

    def restore(self) -> Report:
        return {
            "release": ReleaseRegistry(self.spark, self.options.releases).restore(
                self.options.number
            )
        }

    def export(self) -> Report:
        return asdict(
            training.run_export(self.spark, self.options.model, self.options.output)
        )

    def compare_backends(self) -> Report:
        model = self._model(self.options.model)
        other_model = self._model(self.options.other, self.options.other_version)
        return (
            evaluation.compare_backends(
                model, other_model, self._one_split("test"), self.options.output
            )
            .first()
            .asDict()
        )

    def score(self) -> None:
        texts_df = self._read(
            self.options.input, "raw_abstracts", required=["medical_abstract"]
        )
        scored_df = self._model(self.options.model).predict(
            texts_df.where(~is_blank("medical_abstract"))
        )
        if self.options.probability_map:
            scored_df = scored_df.withColumn(
                "probabilities", probability_map(scored_df)
            ).drop(*PROBABILITY_COLUMNS)
        write_output(scored_df, self.options.output)

    def serve(self) -> None:
        model = self._model(self.options.model)
        service = PredictionService(
            self.spark, self.options.output, model, self.options.keep_for
        )
        service.run(
            stream_files(self.spark, self.options.input, "predict_requests"),
            self.options.interval,
        )
        service.read().show()

    def label_stream(self) -> None:
        conditions_df = self._read(self.options.conditions, "condition_names")
        labeler = StreamingLabeler(
            self.spark,
            self.options.output,
            conditions_df,
            self._teacher(),
            self.settings.labeling,
            self.options.buckets,
        )
        self._follow(labeler, "raw_abstracts")

    def monitor(self) -> None:
        job_cls, schema_name = MONITORS[self.options.table]
        self._follow(
            job_cls(
                self.spark,
                self.options.output,
                retention_seconds=self.options.retention,
            ),
            schema_name,
        )

    def query(self) -> None:
        result_df = all_queries()[self.options.name](self.spark, self.options.tables)
        if self.options.output:
            write_output(result_df, self.options.output)
        else:
            result_df.show(50, truncate=60)

    def _follow(self, job: Any, schema_name: str) -> None:
        job.start(
            stream_files(self.spark, self.options.input, schema_name),
            self.options.interval,
        ).awaitTermination()
        job.read().show()

    def _read(
        self, path: str, schema_name: str, required: Iterable[str] | None = None
    ) -> DataFrame:
        return read_input(self.spark, path, SCHEMAS[schema_name], required)

    def _corpus(self) -> DataFrame:
        """Read the raw abstracts, in either the source schema or the one written by the ingest command."""
        df = self._read(
            self.options.corpus,
            "raw_abstracts",
            required=["condition_label", "medical_abstract"],
        )
        df = df.withColumnRenamed("original_split", "source_file").drop(
            "condition_name"
        )
        require_columns(df.columns, ["source_file"], self.options.corpus)
        return df

    def _all_splits(self) -> DataFrame:
        return self._read(
            self.options.input, "split_abstracts", required=["split", *REQUIRED_COLUMNS]
        )

    def _one_split(self, split: str) -> DataFrame:
        """Read one split of the input. If there is no `split` column, all rows are assigned to that split."""
        df = self._read(
            self.options.input, "split_abstracts", required=REQUIRED_COLUMNS
        )
        return (
            filter_splits(df, [split])
            if "split" in df.columns
            else df.withColumn("split", lit(split))
        )

    def _lexicon(self) -> Lexicon:
        return load_lexicon(self._read(self.options.lexicon, "lexicon"))

    def _stop_words(self) -> tuple[str, ...]:
        if self.options.lexicon:
            return self._lexicon().stop_words
        return tuple(StopWordsRemover.loadDefaultStopWords("english"))

    def _teacher(self) -> Teacher:
        if self.options.onnx_teacher:
            return onnx_teacher(self.options.onnx_teacher)
        if self.options.transformers_teacher:
            return transformers_teacher(self.options.transformers_teacher)
        return build_lexicon_teacher(self._lexicon().cues)

    def _model(self, path: str, version: str | None = None) -> Classifier:
        if path.endswith(".npz"):
            return TextClassifier.load(self.spark, path)
        if release := ReleaseRegistry(self.spark, path).current():
            return TextClassifier.load(self.spark, f"{release}/{MODEL_FILE}")
        analyzer = Analyzer(self._stop_words(), self.settings.features.ngram_range)
        return portable.from_table(
            self._read(path, "model_terms"), version or self.options.version, analyzer
        )
