"""Environment-based configuration for the corpus jobs."""

import logging
import os

from chartlake.llm.tokenization import PieceModel

PSEUDONYM_KEY_ENV_VAR = "CHARTLAKE_PSEUDONYM_KEY"
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

log = logging.getLogger(__name__)


def get_pseudonym_key() -> bytes:
    """Return the secret pseudonymisation key, falling back to an insecure trial key if none is set."""
    if not os.environ.get(PSEUDONYM_KEY_ENV_VAR):
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_KEY_ENV_VAR
        )
    return (os.environ.get(PSEUDONYM_KEY_ENV_VAR) or "trial").encode()


def load_piece_model(model_dir: str | None = None) -> PieceModel:
    """Load the corpus tokenizer from `model_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return PieceModel(
        os.path.join(model_dir or os.environ[TOKENIZER_DIR_ENV_VAR], PIECE_MODEL_FILE)
    )
