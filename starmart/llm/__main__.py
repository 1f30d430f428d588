"""The command line of the corpus jobs: ``python -m starmart.llm JOB DATA_DIR [options]``."""

from starmart.cli import OPTION_HELP, main
from starmart.llm.queries import JOBS

CORPUS_OPTION_HELP = {
    "tokenizer_dir": "the folder of the tokenizer files, if not that which TOKENIZER_DIR names",
    "licenses_dir": "a folder of further licences, one text file each, named by its identifier",
    "shards": "how many shards to write",
}

main(jobs=JOBS, option_help=OPTION_HELP | CORPUS_OPTION_HELP)
