"""Command-line interface: ``python -m eventwarden.llm JOB --source FOLDER [options]``."""

from eventwarden.cli import main
from eventwarden.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.archive_fixity,
        jobs.page_verdicts,
        jobs.page_texts,
        jobs.document_licenses,
        jobs.quality_verdicts,
        jobs.target_likeness,
        jobs.near_duplicates,
        jobs.benchmark_contamination,
        jobs.personal_data_spans,
        jobs.packed_sequences,
        jobs.training_sequences,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS)
