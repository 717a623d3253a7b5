"""Run a text processing job on a data directory and save its result as a new Parquet table."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from farehouse.llm.chat import format_conversations
from farehouse.llm.decontamination import report_benchmark_leaks
from farehouse.llm.fingerprints import fingerprint_documents
from farehouse.llm.jaccard_join import group_similar_documents
from farehouse.llm.katz import score_corpus_fluency
from farehouse.llm.licenses import scan_corpus_licenses
from farehouse.llm.pieces import encode_corpus_pieces
from farehouse.llm.quality import grade_documents
from farehouse.llm.secret_scan import scan_corpus_secrets
from farehouse.llm.token_files import export_token_files
from farehouse.session import build_session

_REPORT_JOBS = (
    grade_documents,
    group_similar_documents,
    report_benchmark_leaks,
    scan_corpus_secrets,
    scan_corpus_licenses,
    fingerprint_documents,
    encode_corpus_pieces,
    format_conversations,
)
_FILE_OUTPUT_JOBS = score_corpus_fluency, export_token_files


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = ArgumentParser(prog="python -m farehouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*_REPORT_JOBS, *_FILE_OUTPUT_JOBS):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        subparser.add_argument("result")
        if job in _FILE_OUTPUT_JOBS:
            subparser.add_argument(
                "--output",
                dest="output_dir",
                help="new folder for the files that the job writes",
            )
        if job is format_conversations:
            subparser.add_argument(
                "--tools",
                dest="tools_path",
                help="JSON Lines with each tool's name and parameters",
            )
    args = vars(parser.parse_args(argv))
    job = args.pop("job")
    result_path = args.pop("result")
    job(build_session(), **args).write.parquet(result_path)


if __name__ == "__main__":
    main()
