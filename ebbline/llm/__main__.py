"""CLI for running a single corpus operator: ``python -m ebbline.llm STEP INPUT OUTPUT``.

Input and output are Parquet tables, so steps can be chained. A step fails if its output exists.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from ebbline.llm import (
    bpe,
    chat,
    fingerprints,
    html_extraction,
    mixing,
    pii,
    quality,
    scoring,
    sharding,
    simhash,
)
from ebbline.session import build_session
from ebbline.sources import files
from ebbline.sources.workspace import materialize, scratch_scope

Model = TypeVar("Model")

_OPTIONS = {
    "model": (
        str,
        "where the model is kept: it is loaded from there, or fitted and saved there",
    ),
    "labels": (str, "a Parquet table of doc_id and quality, 0 or 1"),
    "weights": (str, "a Parquet table of source and weight"),
    "max_copies": (int, "how often a document may be taken"),
    "radius": (int, "the most bits in which near copies differ"),
    "vocabulary": (
        str,
        f"a vocabulary file; else {bpe.DEFAULT_VOCABULARY} in $TOKENIZER_DIR",
    ),
    "shards": (int, "the number of shards"),
}


def _load_or_fit_model(
    spark: SparkSession,
    model_cls: type[Model],
    path: str | None,
    fit: Callable[[], Model],
) -> Model:
    if path and files.exists(spark, path):
        return model_cls.load(spark, path)
    model = fit()
    if path:
        model.save(spark, path)
    return model


def extract(pages: DataFrame, out: str, model: str | None = None) -> None:
    """Replace each page's HTML with its extracted main text."""
    spark = pages.sparkSession
    model_cls = html_extraction.Extractor
    extractor = _load_or_fit_model(
        spark, model_cls, model, lambda: html_extraction.default_extractor(spark)
    )
    extractor.extract(pages).drop("html").write.parquet(out)


def sift(docs: DataFrame, out: str, labels: str, model: str | None = None) -> None:
    """Keep the documents that pass the quality rules."""
    spark = docs.sparkSession

    def fit() -> quality.QualityFilter:
        stats_df = materialize(quality.rule_statistics(docs))
        return quality.QualityFilter.fit(stats_df, spark.read.parquet(labels))

    _load_or_fit_model(spark, quality.QualityFilter, model, fit).keep(
        docs
    ).write.parquet(out)


def deduplicate(docs: DataFrame, out: str, radius: int = 2) -> None:
    """Keep one document from each group of near-duplicates."""
    simhash.SimHash(radius=radius).deduplicate(docs).write.parquet(out)


def fingerprint(docs: DataFrame, out: str) -> None:
    """Replace each text with its Order MinHash signature."""
    fingerprints.with_signatures(docs).drop("text").write.parquet(out)


def redact(docs: DataFrame, out: str, model: str | None = None) -> None:
    """Replace PII with placeholders."""
    spark = docs.sparkSession
    detector = _load_or_fit_model(
        spark, pii.Detector, model, lambda: pii.default_detector(spark)
    )
    detector.redact(docs).write.parquet(out)


def score(docs: DataFrame, out: str, model: str | None = None) -> None:
    """Score each text with a saved language model, or with one trained on the input."""
    model_cls = scoring.LanguageModel
    language_model = _load_or_fit_model(
        docs.sparkSession, model_cls, model, lambda: model_cls.train(docs)
    )
    language_model.score(docs).write.parquet(out)


def mix(docs: DataFrame, out: str, weights: str, max_copies: int = 3) -> None:
    """Resample the sources to their target weights."""
    weight_fn = mixing.table_weights(docs.sparkSession.read.parquet(weights))
    mixing.SourceMixer(weight_fn, max_copies).apply(docs).write.parquet(out)


def encode(docs: DataFrame, out: str, vocabulary: str | None = None) -> None:
    """Replace each text with its token ids."""
    bpe.encode(docs, bpe.Vocabulary.load(vocabulary)).drop("text").write.parquet(out)


def expand(turns: DataFrame, out: str) -> None:
    """Expand conversations into one training example per assistant turn."""
    chat.expand_examples(turns).write.parquet(out)


def shard(docs: DataFrame, out: str, shards: int) -> None:
    """Shuffle the documents into shard directories of roughly equal size."""
    sharding.write_shards(sharding.assign_shards(docs, shards), out)


STEPS = (
    extract,
    sift,
    deduplicate,
    fingerprint,
    redact,
    score,
    mix,
    encode,
    expand,
    shard,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ebbline.llm", description="Prepare a corpus on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="STEP")
    for step in STEPS:
        subparser = subparsers.add_parser(
            step.__name__, help=step.__doc__, description=step.__doc__
        )
        subparser.set_defaults(step=step)
        subparser.add_argument("table", help="the Parquet table to read")
        subparser.add_argument("out", help="a new folder for the result")
        for option in list(inspect.signature(step).parameters.values())[2:]:
            arg_type, help_text = _OPTIONS[option.name]
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=arg_type,
                help=help_text,
                required=option.default is option.empty,
                default=option.default,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one step and clean up its intermediate tables."""
    options = vars(_build_parser().parse_args(argv))
    spark = build_session()
    step = options.pop("step")
    input_path = options.pop("table")
    with scratch_scope(spark):
        step(spark.read.parquet(input_path), **options)


if __name__ == "__main__":
    main()
