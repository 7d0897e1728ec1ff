"""A tokenizer file that is serialized with the job and shipped to executors."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

_LIBRARIES = {".model": "sentencepiece", ".json": "tokenizers"}


@dataclass(frozen=True)
class TokenizerFile:
    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> TokenizerFile:
        """Read a `.model` or `.json` file from `directory`, which defaults to $TOKENIZER_DIR."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{name} is none of {', '.join(_LIBRARIES)}")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of everything that affects token counts: file, library and library version."""
        release = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(release.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts tokens without special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))

        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
