"""``python -m coldspot.llm JOB DATA_DIR`` runs one corpus job."""

from coldspot.cli import get_module_jobs, main
from coldspot.llm import queries

if __name__ == "__main__":
    main(jobs=get_module_jobs(queries))
