"""Batch encoding of texts into token ids and character spans using a ``tokenizers`` file."""

import json
import os
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bronzeyard.llm.batches import sizes_to_offsets, flatten_bytes, split_bytes

# Limits for the per-worker cache of encoded words (about 100 MB).
REMEMBERED_WORDS = 650_000
REMEMBERED_WORD_BYTES = 40
_WORDS_PER_RUN = 32

# Bytes that cannot start a whitespace character in UTF-8.
_IS_NON_SPACE_START_BYTE = ~np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path in ``folder`` (default ``$TOKENIZER_DIR``). Must exist on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes whole UTF-8 texts without adding special tokens.

    Results are flattened across texts. The last array returned holds each text's token offsets.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [encoding.ids for encoding in self._encode(texts)]
        return np.fromiter(chain.from_iterable(ids), "<u4"), sizes_to_offsets(
            [*map(len, ids)]
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and exclusive end as code point offsets within its text."""
        spans = [encoding.offsets for encoding in self._encode(texts)]
        starts, ends = (
            np.array([*chain.from_iterable(spans)], np.int64).reshape(-1, 2).T
        )
        return starts, ends, sizes_to_offsets([*map(len, spans)])

    def _encode(self, texts: pa.Array):
        for text in texts.to_pylist():
            yield self._tokenizer.encode(text.decode(), add_special_tokens=False)


class WordwiseEncoder(Encoder):
    """Byte-level BPE encoder with the same output as ``Encoder``, but several times faster.

    In these vocabularies, a space followed by non-whitespace always starts a new token. Texts are
    split into words at those positions, and only words missing from the cache are tokenized.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [*map(len, vocabulary)]
        self._known: dict[bytes, bytes] = {}

    @staticmethod
    def suits(config: dict) -> bool:
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not (config["normalizer"] or config["post_processor"])
            and not config["model"].get("dropout")
            and all(
                token["content"].isascii() and not (token["lstrip"] or token["rstrip"])
                for token in config["added_tokens"]
            )
            and not any(" " in token["content"] for token in config["added_tokens"])
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = flatten_bytes(texts)
        is_boundary = _word_starts(content)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_bytes(content, word_offsets).dictionary_encode()
        # Convert via NumPy to avoid creating an Arrow scalar per word.
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(self._recall(unique_words), pa.large_binary())
        id_bytes, id_offsets = flatten_bytes(encoded.take(words.indices))
        return (
            id_bytes.view("<u4"),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // 4,
        )

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        (content, text_offsets), (ids, token_offsets) = flatten_bytes(texts), self.ids(
            texts
        )
        # The number of characters that start before each byte offset.
        char_offsets = sizes_to_offsets(content & 0xC0 != 0x80)
        byte_offsets = sizes_to_offsets(self._token_bytes[ids])
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(token_offsets))
        return (
            char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts,
            char_offsets[byte_offsets[1:]] - text_starts,
            token_offsets,
        )

    def _recall(self, words: list[bytes]) -> list[bytes]:
        encoded = [*map(self._known.get, words)]
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        # Evict in LIFO order, since frequent words tend to be cached early.
        while self._known and len(self._known) + len(cache_misses) > REMEMBERED_WORDS:
            self._known.popitem()
        for i, ids in zip(
            cache_misses, self._encode_words([words[i] for i in cache_misses])
        ):
            encoded[i] = ids
            if len(words[i]) <= REMEMBERED_WORD_BYTES:
                self._known[words[i]] = ids
        return encoded

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in chunks that the tokenizer always splits at the same word boundaries."""
        content = b"".join(words)
        word_offsets = sizes_to_offsets([*map(len, words)])
        is_chunk_start = ~_word_starts(np.frombuffer(content, np.uint8))[word_offsets]
        # A lone space may look like a word start only because of the word concatenated after it.
        is_chunk_start[:-1] |= np.diff(word_offsets) == 1
        is_chunk_start[::_WORDS_PER_RUN] = True
        chunks = [
            content[a:b].decode()
            for a, b in pairwise(word_offsets[is_chunk_start].tolist())
        ]
        encodings = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), word_offsets
        )
        id_bytes = ids.tobytes()
        return [
            id_bytes[start:stop]
            for start, stop in pairwise((4 * token_offsets).tolist())
        ]


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets (end included) marking spaces followed by non-whitespace."""
    is_word_start = np.zeros(len(content) + 1, bool)
    is_word_start[:-2] = (content[:-1] == 0x20) & _IS_NON_SPACE_START_BYTE[content[1:]]
    return is_word_start


@cache
def load_encoder(path: str) -> Encoder:
    """Load the encoder for a tokenizer file, cached per worker."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    is_wordwise = WordwiseEncoder.suits(json.loads(tokenizer.to_str()))
    return (WordwiseEncoder if is_wordwise else Encoder)(tokenizer)
