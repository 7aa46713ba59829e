import pytest
from tokenizers import Tokenizer

from fizzlake.llm.queries import TRAINING_TOKENIZER
from fizzlake.llm.tokenizer import ByteLevelTokenizer, vocabulary_path


@pytest.fixture(scope="session")
def tokenizer() -> ByteLevelTokenizer:
    return ByteLevelTokenizer.from_file(vocabulary_path(TRAINING_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token IDs with the tokenizers library."""
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(TRAINING_TOKENIZER))
    reference_tokenizer.encode_special_tokens = True
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
