from chartlake.cli import jobs_in
from chartlake.llm import jobs
from chartlake.llm.cli import main

if __name__ == "__main__":
    main(jobs_in(jobs))
