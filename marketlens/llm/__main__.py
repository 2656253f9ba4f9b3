"""Run a text processing job on a source directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from marketlens.llm.bpe import token_round_trip
from marketlens.llm.decontamination import benchmark_leaks
from marketlens.llm.exact_dedup import exact_copies
from marketlens.llm.language import document_languages
from marketlens.llm.quality import quality_scores
from marketlens.llm.simhash import near_copies
from marketlens.llm.token_counts import token_counts
from marketlens.llm.toxicity import toxicity_scores
from marketlens.llm.url_filter import url_verdicts
from marketlens.llm.warc import archive_round_trip
from marketlens.session import build_session

JOBS = (
    exact_copies,
    near_copies,
    benchmark_leaks,
    quality_scores,
    toxicity_scores,
    document_languages,
    url_verdicts,
    archive_round_trip,
    token_counts,
    token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", help="folder that holds each input table as <name>.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    args.job(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
