"""Command-line interface. Run with ``python -m moodline COMMAND`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from moodline.functions.labels import STRICT_THRESHOLDS, Thresholds
from moodline.functions.text import english_stop_words
from moodline.models.sentiment import ENCODER, MODEL_NAMES, WORD2VEC, load_word_vectors
from moodline.models.skip_gram import SkipGram
from moodline.models.stages import build_word_table_encoder
from moodline.operators.speakers import TOP_SPEAKERS
from moodline.plans import analysis, answering, labelling, training
from moodline.plans.end_to_end import run_all_stages
from moodline.sources.schemas import TABLE_SCHEMAS
from moodline.streaming.requests import start_request_scoring

Arguments = argparse.Namespace


def _read_stop_words(args: Arguments) -> list[str]:
    if args.stop_words is None:
        return english_stop_words()
    return args.stop_words.read_text(encoding="utf-8").lower().split()


def _csv_options(args: Arguments) -> dict[str, bool | str | None]:
    return {"multi_line": args.multi_line, "quarantine": args.quarantine}


def _load_encoder(spark: SparkSession, args: Arguments) -> PipelineModel | str:
    if args.transformer is not None:
        return args.transformer
    return build_word_table_encoder(
        load_word_vectors(spark.read.parquet(args.word_table), ENCODER)
    )


def _read_requests(
    reader: DataFrameReader | DataStreamReader, args: Arguments
) -> DataFrame:
    return reader.schema(TABLE_SCHEMAS["scoring_requests"]).parquet(args.requests)


def _print_metrics(model_name: str, metrics: dict[str, float | None]) -> None:
    for metric, value in sorted(metrics.items()):
        print(f"{model_name}\t{metric}\t{value}")


def _rank(spark: SparkSession, args: Arguments) -> None:
    """Print the most talkative speakers, most positive first."""
    ranking = analysis.rank_speakers(
        spark,
        args.dialogue,
        args.lexicon,
        _read_stop_words(args),
        args.count,
        **_csv_options(args),
    )
    ranking.show(args.count, truncate=False)


def _analyse(spark: SparkSession, args: Arguments) -> None:
    """Write the whole dialogue analysis as one report."""
    analysis.analyse_dialogue(
        spark,
        args.dialogue,
        args.lexicon,
        args.output,
        _read_stop_words(args),
        **_csv_options(args),
    )


def _tokenise(spark: SparkSession, args: Arguments) -> None:
    """Write one row per token, with the file and line where it stands."""
    analysis.tokenise_files(
        spark,
        args.dialogue,
        _read_stop_words(args),
        folder=args.output,
        **_csv_options(args),
    )


def _label(spark: SparkSession, args: Arguments) -> None:
    """Write the labelled corpus that training reads."""
    thresholds = Thresholds(args.low, args.high, args.inclusive)
    paths = args.dialogue, args.lexicon, args.corpus
    labelling.label_corpus(
        spark,
        *paths,
        _read_stop_words(args),
        thresholds,
        args.single_file,
        **_csv_options(args),
    )


def _train_word2vec(spark: SparkSession, args: Arguments) -> None:
    """Train the two-class model on word vectors learned from the corpus."""
    skip_gram = SkipGram(
        width=args.width,
        passes=args.passes,
        min_count=args.min_count,
        partitions=args.partitions,
    )
    result = training.train_word2vec_classifier(
        spark,
        args.corpus,
        _read_stop_words(args),
        f"{args.models}/{WORD2VEC}",
        vectors=skip_gram,
    )
    _print_metrics(WORD2VEC, result.metrics)


def _train_encoder(spark: SparkSession, args: Arguments) -> None:
    """Train the three-class model on a fixed sentence encoder."""
    model_dir = f"{args.models}/{ENCODER}"
    result = training.train_encoder_classifier(
        spark, args.corpus, _load_encoder(spark, args), model_dir
    )
    _print_metrics(ENCODER, result.metrics)


def _run_all(spark: SparkSession, args: Arguments) -> None:
    """Label, train both models and answer the requests, skipping stages that are finished."""
    inputs = (
        args.dialogue,
        args.lexicon,
        _read_stop_words(args),
        _load_encoder(spark, args),
    )
    requests = _read_requests(spark.read, args)
    result = run_all_stages(spark, *inputs, requests, args.output, **_csv_options(args))
    for model_name, metrics in result.metrics.items():
        _print_metrics(model_name, metrics)


def _predict_sentences(spark: SparkSession, args: Arguments) -> None:
    """Print a model's answer to each of a few sentences."""
    models = answering.load_models(spark, args.models)
    predictions = answering.answer_sentences(spark, args.sentences, models, args.model)
    for row in predictions.orderBy("request_id").take(len(args.sentences)):
        print(row.message)


def _score_batch(spark: SparkSession, args: Arguments) -> None:
    """Answer a Parquet folder of requests."""
    models = answering.load_models(spark, args.models)
    answering.answer_requests(_read_requests(spark.read, args), models, args.output)


def _score_stream(spark: SparkSession, args: Arguments) -> None:
    """Answer requests as their files land in a folder, resuming where the last run stopped."""
    requests = _read_requests(spark.readStream, args)
    models = answering.load_models(spark, args.models)
    start_request_scoring(
        requests, models, args.output, args.interval
    ).awaitTermination()


_PATH_ARG_HELP = {
    "dialogue": "CSV file or folder with the header raw_character_text,spoken_words",
    "lexicon": "headerless word list: a word, a comma or tab, and a valence per line",
    "corpus": "folder of the labelled corpus; training also reads a growing one",
    "models": "folder that holds the models, as w2v and bert",
    "requests": "Parquet folder of scoring requests",
    "output": "folder for the result",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="moodline", description="Sentiment of spoken lines."
    )
    parser.add_argument(
        "--stop-words", type=Path, help="local text file; default: English list"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        if "dialogue" in path_args:
            subparser.add_argument(
                "--multi-line", action="store_true", help="fields hold line breaks"
            )
            subparser.add_argument(
                "--quarantine", help="folder for malformed transcript lines"
            )
        return subparser

    rank = add_command("rank", _rank, "dialogue", "lexicon")
    rank.add_argument(
        "--count", type=int, default=TOP_SPEAKERS, help="number of speakers"
    )

    add_command("analyse", _analyse, "dialogue", "lexicon", "output")
    add_command("tokenise", _tokenise, "dialogue", "output")

    label = add_command("label", _label, "dialogue", "lexicon", "corpus")
    label.add_argument(
        "--low", type=int, default=STRICT_THRESHOLDS.low, help="lower end of neutral"
    )
    label.add_argument(
        "--high", type=int, default=STRICT_THRESHOLDS.high, help="upper end of neutral"
    )
    label.add_argument(
        "--inclusive", action="store_true", help="the ends are not neutral"
    )
    label.add_argument("--single-file", action="store_true", help="write just one file")

    word2vec = add_command("train-word2vec", _train_word2vec, "corpus", "models")
    word2vec.add_argument("--width", type=int, default=SkipGram.width)
    word2vec.add_argument("--passes", type=int, default=SkipGram.passes)
    word2vec.add_argument("--min-count", type=int, default=SkipGram.min_count)
    word2vec.add_argument("--partitions", type=int, default=SkipGram.partitions)

    for encoder_parser in (
        add_command("train-encoder", _train_encoder, "corpus", "models"),
        add_command("run-all", _run_all, "dialogue", "lexicon", "requests", "output"),
    ):
        source = encoder_parser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--transformer", help="folder with model.onnx and tokenizer.json"
        )
        source.add_argument(
            "--word-table", help="Parquet table with the vectors of the model bert"
        )

    ask = add_command("ask", _predict_sentences, "models")
    ask.add_argument("sentences", nargs="+")
    ask.add_argument("--model", choices=MODEL_NAMES, default=WORD2VEC)

    add_command("answer", _score_batch, "models", "requests", "output")

    follow = add_command("follow", _score_stream, "models", "requests", "output")
    follow.add_argument(
        "--interval", help="such as '10 seconds'; default: stop when caught up"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("moodline").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("moodline").config(
        "spark.ui.enabled", "false"
    )
    args.run(SparkSession.getActiveSession() or builder.getOrCreate(), args)
