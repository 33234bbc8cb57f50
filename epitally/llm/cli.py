"""Apply one corpus operator to a Parquet table and write its result as a new one."""

import argparse
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trim

from epitally.llm.jaccard import JaccardJoin
from epitally.llm.language_model import score_documents
from epitally.llm.licenses import known_licenses, read_licenses, scan_licenses
from epitally.llm.mixing import SourceMix
from epitally.llm.personal_data import PersonalDataFinder
from epitally.llm.quality import QualityRules
from epitally.llm.secret_scan import SecretForest, find_candidates
from epitally.llm.tokenizing import PieceTokenizer
from epitally.llm.urls import UrlFilter, UrlRule
from epitally.llm.vectors import VectorDeduplicator
from epitally.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or start_session(
        f"epitally.llm {options.command}"
    )
    options.run(spark.read.parquet(options.input), options).write.parquet(
        options.output
    )


def _filter_quality(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    rules = QualityRules(min_words=options.min_words)
    references = (
        rules.references(docs.sparkSession.read.parquet(options.trusted))
        if options.trusted
        else None
    )
    return rules.filtered(docs, references)


def _deduplicate(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    return JaccardJoin(options.threshold, options.shingle_words).deduplicated(docs)


def _group_duplicate_vectors(
    vectors: DataFrame, options: argparse.Namespace
) -> DataFrame:
    return VectorDeduplicator(options.threshold).groups(vectors)


def _redact(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    seeds = docs.sparkSession.read.parquet(options.seeds) if options.seeds else None
    return PersonalDataFinder(seeds=seeds).redacted(docs)


def _scan_secrets(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    candidates = find_candidates(docs, path_column=options.path_column)
    if not options.findings:
        return candidates
    return SecretForest.train(docs.sparkSession.read.parquet(options.findings)).judge(
        candidates
    )


def _scan_licenses(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    catalogue = known_licenses(docs.sparkSession)
    if options.catalogue:
        catalogue = catalogue.union(read_licenses(docs.sparkSession, options.catalogue))
    return scan_licenses(docs, catalogue)


def _filter_urls(pages: DataFrame, options: argparse.Namespace) -> DataFrame:
    rule_specs = (
        (action, *rule.partition("/"))
        for action in ("allow", "block")
        for rule in getattr(options, action)
    )
    rules = [
        UrlRule(action, host, slash + path) for action, host, slash, path in rule_specs
    ]
    block_list = pages.sparkSession.read.text(options.block_list).select(
        trim("value").alias("url")
    )
    return UrlFilter(block_list, rules).allowed(pages)


def _score(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    return score_documents(
        docs, lit(False), options.order, leave_one_out=True
    ).documents


def _mix(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    weights = {source: float(weight) for source, weight in options.weight}
    return SourceMix(weights, options.scale, options.max_epochs).mixed(docs)


def _encode(docs: DataFrame, options: argparse.Namespace) -> DataFrame:
    return PieceTokenizer(options.model.read_bytes()).encode(docs)


def _decode(encoded: DataFrame, options: argparse.Namespace) -> DataFrame:
    return PieceTokenizer(options.model.read_bytes()).decode(encoded).drop("token_ids")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="epitally.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, summary: str, columns: str = "doc_id and text"
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input", required=True, help=f"Parquet table with {columns}"
        )
        subparser.add_argument("--output", required=True, help="new Parquet folder")
        subparser.set_defaults(run=handler)
        return subparser

    quality = add_command(
        "quality",
        _filter_quality,
        "keep the texts that pass the quality rules",
        "doc_id, text and lang",
    )
    quality.add_argument("--min-words", type=int, default=QualityRules.min_words)
    quality.add_argument(
        "--trusted", help="documents to learn each language from; default: the input"
    )

    deduplicate = add_command(
        "deduplicate",
        _deduplicate,
        "keep one text of each group of exact and near copies",
    )
    deduplicate.add_argument(
        "--threshold",
        type=float,
        default=JaccardJoin.threshold,
        help="least Jaccard similarity",
    )
    deduplicate.add_argument(
        "--shingle-words", type=int, default=JaccardJoin.shingle_words
    )

    vectors = add_command(
        "vectors",
        _group_duplicate_vectors,
        "group near-duplicate embeddings",
        "vec_id, embedding and label",
    )
    vectors.add_argument(
        "--threshold",
        type=float,
        default=VectorDeduplicator.threshold,
        help="least cosine",
    )

    redact = add_command(
        "redact", _redact, "replace personal data by marks such as [EMAIL]"
    )
    redact.add_argument(
        "--seeds",
        help="Parquet table of further known identifiers, with value and kind",
    )

    secrets = add_command(
        "secrets",
        _scan_secrets,
        "list possible keys and passwords in clear text",
        "doc_id, text and a path",
    )
    secrets.add_argument("--path-column", default="path")
    secrets.add_argument(
        "--findings",
        help="an earlier result with the label is_secret, by which to judge these",
    )

    licenses = add_command(
        "licenses", _scan_licenses, "name the licences and notices in each text"
    )
    licenses.add_argument(
        "--catalogue", help="folder of further licences, one text file each"
    )

    urls = add_command(
        "urls", _filter_urls, "keep the pages that are not blocked", "url"
    )
    urls.add_argument(
        "--block-list", required=True, help="text file of URLs, one per line"
    )
    for action in ("allow", "block"):
        urls.add_argument(
            f"--{action}",
            nargs="+",
            default=[],
            metavar="HOST[/PATH]",
            help="overrides the list",
        )

    score = add_command(
        "score", _score, "score each text by an n-gram model of all the others"
    )
    score.add_argument("--order", type=int, default=3)

    mix = add_command(
        "mix",
        _mix,
        "repeat, cut or leave out texts to meet target weights",
        "doc_id, text and source",
    )
    mix.add_argument(
        "--weight",
        nargs=2,
        action="append",
        required=True,
        metavar=("SOURCE", "WEIGHT"),
    )
    mix.add_argument(
        "--scale",
        type=float,
        default=SourceMix.scale,
        help="the mix's words over the input's",
    )
    mix.add_argument("--max-epochs", type=int, default=SourceMix.max_epochs)

    encode = add_command("encode", _encode, "turn texts into token ids")
    decode = add_command(
        "decode", _decode, "turn token ids back into texts", "token_ids"
    )
    for tokenizer_parser in (encode, decode):
        tokenizer_parser.add_argument(
            "--model", type=Path, required=True, help="SentencePiece model file"
        )
    return parser
