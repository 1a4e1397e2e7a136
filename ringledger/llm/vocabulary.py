"""A common interface to pretrained tokenizers, with support for texts of any length."""

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import sentencepiece
import tiktoken
import tokenizers

from ringledger.llm.batching import batch_by_weight

TokenIds = Sequence[int]
SplitPointFinder = Callable[[str, int], int | None]

BATCH_BYTES = 1 << 20
SEGMENT_CHARS = 8192

# Pre-tokenization pattern for byte-level BPE; rank files do not include it.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SINGLE_SPACE_PATTERN = r"(?<=[\w!-~]) (?=[\w!-~])"
# Word characters (digits, Latin letters, kana and Han) and the delimiters that can end a word.
_WORD_END_PATTERN = r"(?<=[0-9A-Za-z\u3041-\u3096\u30a1-\u30fa\u4e00-\u9fa5])"
_WORD_DELIMITERS = ' \t\r\n,.;:!?/"、。，！？'


@dataclass(frozen=True)
class Encoder:
    """A loaded tokenizer that does not add special tokens, truncate or pad.

    ``next_cut`` finds the first split point, at or after a given offset, that no token spans.
    Some tokenizers add a marker at the start of every text. ``lead`` is a dummy prefix that absorbs
    this marker on every segment after the first; its tokens are then dropped.
    """

    encode_batch: Callable[[list[str]], list[TokenIds]]
    decode: Callable[[list[int]], str]
    size: int
    end_id: int | None
    next_cut: SplitPointFinder
    lead: str = ""

    def segments(self, text: str, segment_chars: int) -> Iterator[str]:
        """Yield segments that end at the first safe split point after ``segment_chars`` characters.

        If there is none, as in a long run of one letter, the remainder is yielded as one segment.
        """
        start = 0
        while end := self.next_cut(text, start + segment_chars):
            yield text[start:end]
            start = end
        yield text[start:]

    def encode[K](
        self,
        texts: Iterable[tuple[K, str]],
        batch_bytes: int = BATCH_BYTES,
        segment_chars: int = SEGMENT_CHARS,
    ) -> Iterator[tuple[K, TokenIds]]:
        """Yield the key and token ids of each text segment, in order, batching by byte size.

        Concatenating the ids of a text's segments gives exactly the ids of the unsplit text.
        """
        prefix_length = len(*self.encode_batch([self.lead]))
        keyed_segments = (
            (key, self.lead + segment, prefix_length) if index else (key, segment, 0)
            for key, text in texts
            for index, segment in enumerate(self.segments(text, segment_chars))
        )
        for batch in batch_by_weight(
            keyed_segments, lambda item: len(item[1].encode()) + 1, batch_bytes
        ):
            keys, segments, offsets = zip(*batch)
            for key, token_ids, offset in zip(
                keys, self.encode_batch(list(segments)), offsets
            ):
                yield key, token_ids[offset:]


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the job so executors need no local copy."""

    suffix: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a ``.model``, ``.json`` or ``.tiktoken`` file, by default from ``TOKENIZER_DIR``."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        if path.suffix not in _LOADERS:
            raise ValueError(
                f"{name} is no tokenizer file; expected one of {list(_LOADERS)}"
            )
        return cls(path.suffix, path.read_bytes())

    def encoder(self) -> Encoder:
        """Load the tokenizer. Call this once per task."""
        return _LOADERS[self.suffix](self.content)


def _load_sentencepiece(content: bytes) -> Encoder:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(model.vocab_size())))
    probe = "A  \N{LATIN SMALL LIGATURE FI}\ne\N{COMBINING ACUTE ACCENT} "
    preserves_text = model.normalize(probe).removeprefix("▁") == probe.replace(" ", "▁")
    if (
        preserves_text
        and "<0x00>" in pieces
        and not any("\0" in piece for piece in pieces)
    ):
        find_split_point = _make_piece_split_finder(pieces)
        prefix = "\0"
    else:
        has_multiword_pieces = any("▁" in piece.lstrip("▁") for piece in pieces)
        find_split_point = _make_delimiter_split_finder(
            "" if has_multiword_pieces else " "
        )
        prefix = "a"
    return Encoder(
        encode_batch=lambda texts: model.encode(texts, num_threads=1),
        decode=model.decode,
        size=len(pieces),
        end_id=model.eos_id() if model.eos_id() >= 0 else None,
        next_cut=find_split_point,
        lead=prefix,
    )


def _load_tokenizer_json(content: bytes) -> Encoder:
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()

    def encode_batch(texts: list[str]) -> list[TokenIds]:
        return [
            item.ids
            for item in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def is_word_boundary(word: str, delimiter: str) -> bool:
        left, right, combined = encode_batch(
            [word, delimiter + word, word + delimiter + word]
        )
        _, first_span = model.pre_tokenizer.pre_tokenize_str(word + delimiter + word)[0]
        return first_span == (0, len(word)) and left + right == combined

    added_chars = "".join(
        token.content for token in model.get_added_tokens_decoder().values()
    )
    candidates = (
        char
        for char in _WORD_DELIMITERS
        if model.pre_tokenizer and char not in added_chars
    )
    delimiters = "".join(
        char
        for char in candidates
        if all(is_word_boundary(word, char) for word in "a1字")
    )
    eos_ids = (model.token_to_id(name) for name in ("<|endoftext|>", "</s>"))
    return Encoder(
        encode_batch=encode_batch,
        decode=lambda ids: model.decode(ids, skip_special_tokens=False),
        size=model.get_vocab_size(),
        end_id=next((eos_id for eos_id in eos_ids if eos_id is not None), None),
        next_cut=_make_delimiter_split_finder(delimiters),
    )


def _load_tiktoken(content: bytes) -> Encoder:
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    model = tiktoken.Encoding(
        "ranks", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Encoder(
        encode_batch=lambda texts: [model.encode_to_numpy(text) for text in texts],
        decode=model.decode,
        size=model.n_vocab + 1,
        end_id=model.n_vocab,
        next_cut=_make_delimiter_split_finder(_WORD_DELIMITERS),
    )


def _make_delimiter_split_finder(delimiters: str) -> SplitPointFinder:
    """Build a split point finder for a tokenizer that pre-tokenizes into words at ``delimiters``."""
    word_end = f"{_WORD_END_PATTERN}[{re.escape(delimiters)}]" if delimiters else "(?!)"
    pattern = re.compile(
        f"{word_end}|{_SINGLE_SPACE_PATTERN}" if " " in delimiters else word_end
    )
    return lambda text, start: (match := pattern.search(text, start)) and match.start()


def _make_piece_split_finder(pieces: list[str]) -> SplitPointFinder:
    """Build a split point finder for a tokenizer that does not normalize its input.

    It is safe to split between any two characters that are not adjacent in any piece.
    """
    piece_bigrams = {
        piece[i : i + 2] for piece in pieces for i in range(len(piece) - 1)
    }

    def find_split_point(text: str, start: int) -> int | None:
        bigrams = ((i, text[i - 1 : i + 1]) for i in range(start, len(text)))
        return next(
            (
                i
                for i, bigram in bigrams
                if bigram.replace(" ", "▁") not in piece_bigrams
            ),
            None,
        )

    return find_split_point


_LOADERS = {
    ".model": _load_sentencepiece,
    ".json": _load_tokenizer_json,
    ".tiktoken": _load_tiktoken,
}
