import pytest
from tokenizers import Tokenizer

from orderloom.llm.recipe import WORD_TOKENIZER
from orderloom.llm.tokenizing import tokenizer_path


@pytest.fixture(scope="session")
def library_ids():
    """Return a reference encoder that gets a full text's token IDs directly from the tokenizers library."""
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
