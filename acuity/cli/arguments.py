"""Argument parser for the CLI subcommands and their options."""

from __future__ import annotations

from argparse import ArgumentParser

from acuity.cli.commands import INSPECTIONS, MONITORS
from acuity.levels import EVALUATION_SPLITS
from acuity.models.classifier import DEFAULT_VERSION
from acuity.plans.cross_validation import N_FOLDS
from acuity.plans.labeling import PILOT_MAX_LENGTH, PILOT_SIZE
from acuity.plans.retraining import STAGES
from acuity.queries.catalog import all_queries
from acuity.streaming.live_table import RETENTION_SECONDS

CORPUS_HELP = "the raw abstracts"
CONDITIONS_HELP = "the table of condition labels and names"
LABELED_HELP = "a labelled table"
SPLITS_HELP = "the output of the split command"
SPLITS_OR_SINGLE_HELP = "the output of the split command, or one split alone"
MODEL_HELP = "a saved model (.npz), a folder of releases, or a portable model table"
SAVED_MODEL_HELP = "a saved model (.npz)"
RELEASES_HELP = "the folder of releases"
FOLDER = "the folder for the job's outputs"
OUTPUT_TABLE_HELP = "the table to write"
REPORT_HELP = "the JSON report to write"


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="acuity",
        description="Tables are Parquet, or CSV if the path ends in .csv.",
    )
    parser.add_argument(
        "--settings", metavar="TOML", help="parameters that differ from the defaults"
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        metavar="N",
        help="run on this machine instead of a cluster",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, *parents: ArgumentParser, **path_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        for option, help_text in path_options.items():
            subparser.add_argument(
                f"--{option}", required=True, metavar="PATH", help=help_text
            )
        return subparser

    teacher_args = ArgumentParser(add_help=False)
    teacher_group = teacher_args.add_mutually_exclusive_group(required=True)
    teacher_group.add_argument(
        "--lexicon", metavar="PATH", help="use the built-in teacher with this word list"
    )
    teacher_group.add_argument(
        "--onnx-teacher",
        metavar="FOLDER",
        help="use the model.onnx and tokenizer.json in a folder",
    )
    teacher_group.add_argument(
        "--transformers-teacher", metavar="NAME", help="use a Transformers checkpoint"
    )

    lexicon_args = ArgumentParser(add_help=False)
    lexicon_args.add_argument(
        "--lexicon",
        metavar="PATH",
        help="the stop words (default: Spark's English list)",
    )

    model_args = ArgumentParser(add_help=False, parents=[lexicon_args])
    model_args.add_argument(
        "--version",
        default=DEFAULT_VERSION,
        help="the model's version (default: %(default)s)",
    )

    probe_args = ArgumentParser(add_help=False)
    probe_args.add_argument(
        "--urgent-probe",
        metavar="TEXT",
        help="a text that the model must find urgent to be deployed",
    )

    stream_args = ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--interval",
        help='keep running at this pace, such as "5 seconds" (default: catch up and end)',
    )

    ingest = add_command(
        "ingest",
        "store the raw CSV files as one table",
        labels=CONDITIONS_HELP,
        output=OUTPUT_TABLE_HELP,
    )
    ingest.add_argument("--train", required=True, metavar="PATH", help="the train file")
    ingest.add_argument("--test", required=True, metavar="PATH", help="the test file")

    add_command(
        "explore",
        "report on the raw corpus",
        lexicon_args,
        corpus=CORPUS_HELP,
        conditions=CONDITIONS_HELP,
        output=FOLDER,
    )
    inspect = add_command(
        "inspect",
        "report on labels, splits or a request log",
        input="the table",
        output=FOLDER,
    )
    inspect.add_argument("subject", choices=INSPECTIONS)
    add_command(
        "convert",
        "copy a labelled table between Parquet and CSV",
        input=LABELED_HELP,
        output=OUTPUT_TABLE_HELP,
    )

    pilot = add_command(
        "pilot",
        "try the teacher on a sample",
        teacher_args,
        corpus=CORPUS_HELP,
        output=FOLDER,
    )
    pilot.add_argument(
        "--size",
        type=int,
        default=PILOT_SIZE,
        help="texts to draw (default: %(default)s)",
    )
    pilot.add_argument(
        "--max-length",
        type=int,
        default=PILOT_MAX_LENGTH,
        help="in tokens (default: %(default)s)",
    )

    label = add_command(
        "label",
        "label the whole corpus",
        teacher_args,
        corpus=CORPUS_HELP,
        conditions=CONDITIONS_HELP,
        output=FOLDER,
    )
    label.add_argument(
        "--resume",
        action="store_true",
        help="keep what the checkpoint has under the same settings",
    )
    label.add_argument(
        "--limit", type=int, metavar="N", help="make a trial on N pending texts"
    )
    label.add_argument(
        "--checkpoint-every",
        type=int,
        metavar="N",
        help="texts per commit (default: by speed)",
    )
    label.add_argument(
        "--budget-seconds",
        type=float,
        metavar="S",
        help="stop between chunks after this long",
    )

    add_command(
        "import-checkpoint",
        "start a labelling folder from rows labelled elsewhere",
        input=LABELED_HELP,
        output=FOLDER,
    )

    relabel = add_command(
        "relabel",
        "apply another threshold to stored scores",
        input=LABELED_HELP,
        output="a new table",
    )
    relabel.add_argument(
        "--threshold", type=float, required=True, help="above 0.5 and at most 1"
    )
    relabel.add_argument(
        "--levels-only",
        action="store_true",
        help="change no other column, and add none",
    )

    split = add_command(
        "split", "make the train, validation and test sets", output=OUTPUT_TABLE_HELP
    )
    split.add_argument("--input", metavar="PATH", help=LABELED_HELP)
    split.add_argument(
        "--labeling",
        metavar="FOLDER",
        help="else the final table or checkpoint of this labelling job",
    )

    add_command(
        "train",
        "fit the linear classifier",
        model_args,
        input=SPLITS_OR_SINGLE_HELP,
        output="the .npz file to write",
    )
    add_command(
        "train-network",
        "fit the neural challenger",
        lexicon_args,
        input=SPLITS_HELP,
        output=FOLDER,
    )
    add_command(
        "compare-models",
        "fit and compare both kinds of model",
        model_args,
        input=SPLITS_HELP,
        output=FOLDER,
    )

    tune = add_command(
        "tune",
        "choose vocabulary size and penalty on validation",
        lexicon_args,
        input=SPLITS_HELP,
        output=FOLDER,
    )
    tune.add_argument(
        "--max-features",
        type=int,
        nargs="+",
        required=True,
        metavar="N",
        help="vocabulary sizes to try",
    )
    tune.add_argument(
        "--c",
        type=float,
        nargs="+",
        required=True,
        help="inverse penalty strengths to try",
    )

    cross_validate = add_command(
        "cross-validate",
        "predict each train row unseen",
        lexicon_args,
        input=SPLITS_OR_SINGLE_HELP,
        output=FOLDER,
    )
    cross_validate.add_argument(
        "--folds", type=int, default=N_FOLDS, help="at least 2 (default: %(default)s)"
    )
    cross_validate.add_argument(
        "--seed",
        type=int,
        default=42,
        help="for dealing the texts (default: %(default)s)",
    )

    evaluate = add_command(
        "evaluate",
        "measure a stored model",
        model_args,
        model=MODEL_HELP,
        input=SPLITS_OR_SINGLE_HELP,
        output=FOLDER,
    )
    evaluate.add_argument("--split", required=True, choices=EVALUATION_SPLITS)

    add_command(
        "gate",
        "approve or reject a validation report",
        metrics="the JSON report to judge",
        output=REPORT_HELP,
    )

    retrain = add_command(
        "retrain",
        "split, train, gate and deploy",
        model_args,
        probe_args,
        input=LABELED_HELP,
        output=FOLDER,
    )
    retrain.add_argument(
        "--force", action="store_true", help="redo every stage, changed or not"
    )
    retrain.add_argument("--stop-after", choices=STAGES, help="end the run early")

    deploy = add_command(
        "deploy",
        "check a model and put it in service",
        probe_args,
        model=SAVED_MODEL_HELP,
        releases=RELEASES_HELP,
    )
    deploy.add_argument(
        "--input",
        required=True,
        metavar="PATH",
        help="the splits, or validation texts alone",
    )
    add_command(
        "recover",
        "finish a crashed deployment and verify all releases",
        releases=RELEASES_HELP,
        input=SPLITS_OR_SINGLE_HELP,
    )
    restore = add_command(
        "restore", "put an earlier release back in service", releases=RELEASES_HELP
    )
    restore.add_argument(
        "--number", type=int, required=True, help="the release to restore"
    )

    add_command(
        "export",
        "write a linear model as a portable table",
        model=SAVED_MODEL_HELP,
        output=OUTPUT_TABLE_HELP,
    )
    compare_backends = add_command(
        "compare-backends",
        "compare two models' answers",
        model_args,
        model=MODEL_HELP,
        other=MODEL_HELP,
    )
    compare_backends.add_argument(
        "--other-version", help="the other model's version (default: the same)"
    )
    compare_backends.add_argument(
        "--input", required=True, metavar="PATH", help=SPLITS_OR_SINGLE_HELP
    )
    compare_backends.add_argument(
        "--output", required=True, metavar="PATH", help=REPORT_HELP
    )
    score = add_command(
        "score",
        "classify a table of texts",
        model_args,
        model=MODEL_HELP,
        input="the texts",
        output=OUTPUT_TABLE_HELP,
    )
    score.add_argument(
        "--probability-map",
        action="store_true",
        help="one map by level, not three columns (Parquet)",
    )

    stream_input_help = "the folder in which Parquet files arrive"
    serve = add_command(
        "serve",
        "answer a stream of requests",
        model_args,
        stream_args,
        model=MODEL_HELP,
        input=stream_input_help,
        output=FOLDER,
    )
    serve.add_argument(
        "--keep-for",
        metavar="AGE",
        help='how long to list answers, such as "30d" (default: always)',
    )
    label_stream = add_command(
        "label-stream",
        "label arriving texts",
        teacher_args,
        stream_args,
        input=stream_input_help,
        conditions=CONDITIONS_HELP,
        output=FOLDER,
    )
    label_stream.add_argument(
        "--buckets",
        type=int,
        metavar="N",
        help="of a new table (default: shuffle partitions)",
    )
    monitor = add_command(
        "monitor",
        "keep a monitoring table current",
        stream_args,
        input=stream_input_help,
        output=FOLDER,
    )
    monitor.add_argument("table", choices=MONITORS)
    monitor.add_argument(
        "--retention",
        type=float,
        default=RETENTION_SECONDS,
        help="seconds to keep folded segments",
    )

    query = add_command(
        "query",
        "run a ready-made report or job",
        tables="the folder of NAME.parquet tables",
    )
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--output",
        metavar="PATH",
        help="write the result here instead of showing its first rows",
    )
    return parser
