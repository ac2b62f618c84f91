"""The command line of the corpus jobs: ``python -m sharetrail.llm <job> <data folder> <output folder>``."""

import argparse
import inspect
from collections.abc import Sequence

from sharetrail.llm.queries import JOBS
from sharetrail.runtime import application_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a job. Its result goes to ``<output folder>/result``, and the files that it writes to ``files`` there."""
    summaries = "\n".join(
        f"  {name:22}{inspect.getdoc(job)}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="python -m sharetrail.llm",
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir",
        help="the folder that holds the job's table, such as documents.parquet",
    )
    parser.add_argument("output", help="a new folder")
    parser.add_argument(
        "--index-dir", help="the digest index of earlier runs, for exact_dedup"
    )
    parser.add_argument(
        "--model-dir", help="the files that maxent_model wrote, for stored_model_scores"
    )
    parser.add_argument(
        "--tokenizer-dir",
        help="the folder of the vocabulary files, by default $TOKENIZER_DIR",
    )
    options = parser.parse_args(arguments)

    job = JOBS[options.job]
    accepted = inspect.signature(job).parameters
    given = {
        name: value
        for name in ("index_dir", "model_dir", "tokenizer_dir")
        if (value := getattr(options, name))
    }
    if unused := given.keys() - accepted.keys():
        parser.error(f"{options.job} does not take --{min(unused).replace('_', '-')}")
    if "model_dir" in accepted.keys() - given.keys():
        parser.error(f"{options.job} needs --model-dir")
    if "output_dir" in accepted:
        given["output_dir"] = f"{options.output}/files"
    job(application_session(), options.data_dir, **given).write.parquet(
        f"{options.output}/result"
    )


if __name__ == "__main__":
    main()
