"""Byte-level BPE as a transducer, and streaming decoding.

The encoding of a piece has a useful property: cut at any of its token boundaries,
the left part is encoded exactly as if it stood alone. So each prefix of a piece has
one last token, and reading a byte only has to find the last token of the new
prefix: the one whose neighbour to the left is compatible with it.

A transducer state is what that search still needs: the bytes since the first place
where a longer token may yet start, and the last token at each such place. States
and transitions are made when first needed and then looked up. When only one place
is open, everything before it is settled and its tokens are emitted; the lookahead
is bounded by the longest token.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from terrasift.llm.tables import map_texts
from terrasift.session import read_table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
HEAD = 5  # many pieces begin with the same bytes: so many are read once
STATES = 250_000  # transducer states a worker keeps, about 0.5 KB each; all are dropped and made anew beyond that
PIECES = 150_000  # encoded pieces of under 64 characters it remembers, and as many older ones, about 200 bytes each


class Vocabulary:
    """Tokens and merge ranks, read from lines of `<base64 token> <rank>`."""

    def __init__(self, lines: str):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.merges: dict[bytes, tuple[int, bytes, bytes] | None] = {}

    def merged(self, piece: bytes, below: int | None = None) -> list[bytes]:
        """The tokens of a short piece, by applying the lowest-ranked merge again and again; with `below`, only ranks below it."""
        never = len(self.ranks) if below is None else below
        rank = self.ranks.get
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i:i + 2], never) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) < never:
            at = pairs.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at > 0:
                pairs[at - 1] = rank(parts[at - 1] + parts[at], never)
            if at < len(pairs):
                pairs[at] = rank(parts[at] + parts[at + 1], never)
        return parts

    def made(self, token: bytes) -> tuple[int, bytes, bytes] | None:
        """The merge that makes a token: its rank and the two tokens merged, -1 for a single byte.

        None if the token's merges do not come in the order of their ranks.
        """
        if token not in self.merges:
            rank, halves = (self.ranks[token], self.merged(token, self.ranks[token])) if len(token) > 1 else (-1, [b"", b""])
            ordered = len(halves) == 2 and all(len(half) < 2 or (self.ranks[half] < rank and self.made(half)) for half in halves)
            self.merges[token] = (rank, *halves) if ordered else None
        return self.merges[token]

    def compatible(self, left: bytes, right: bytes) -> bool:
        """Whether the two tokens can stand side by side in an encoding; an empty left is the start.

        They can unless a merge across their border was due before one inside them. So the merges
        next to the border are undone, the latest first. Of equal ranks, the left one came first.
        """
        merges, rank, due = self.merges, self.ranks.get, len(self.ranks)
        of_left, of_right = merges.get(left) or self.made(left), merges.get(right) or self.made(right)
        if not (of_left and of_right):
            return self.merged(left + right) == ([left, right] if left else [right])
        if not left:
            return True
        while rank(left + right, due) >= due:
            if of_left[0] > of_right[0]:
                due, _, left = of_left
                of_left = merges.get(left) or self.made(left)
            elif of_right[0] >= 0:
                due, right = of_right[0] + 1, of_right[1]
                of_right = merges.get(right) or self.made(right)
            else:
                return True
        return False


class Pieces(dict):
    """Encoded pieces by their text, encoded when first asked for.

    Once `PIECES` are held they become the older ones, and the older ones before them are
    forgotten. A piece that is asked for again in time stays, so frequent ones are encoded once.
    """

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self.encode(piece.encode("utf-8"))
        if len(piece) < 64:
            if len(self) >= PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class Encoder:
    """Encodes pieces with a transducer whose states are made on demand.

    A state is the bytes since the first open place, then for each open place how many
    bytes before their end it lies and the last token up to it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.prefixes = {token[:i] for token in vocabulary.ranks for i in range(1, len(token))}
        self.split = regex.compile(SPLIT)
        self.pieces = Pieces(self._piece)
        self._restart()

    def _restart(self) -> None:
        self.states = [(b"", 0, b"")]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, bytes, bool]] = {}
        self.heads: dict[bytes, tuple[int, list[int], list[bytes]]] = {}  # what the first bytes of a piece lead to

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; none for NULL."""
        return np.frombuffer(b"".join(map(self.pieces.__getitem__, self.split.findall(text or ""))), np.int32)

    def _piece(self, piece: bytes) -> bytes:
        ranks = self.vocabulary.ranks
        if piece in ranks:
            return array("i", (ranks[piece],)).tobytes()
        # No state is needed after the last byte: most pieces are rare, and end where no other goes on.
        head, rest = piece[:-1][:HEAD], piece[HEAD:-1]
        if head not in self.heads:
            self.heads[head] = self._read(head, 0, [], [])
        state, ids, waiting = self._read(rest, *self.heads[head])
        step = self.steps.get(state << 8 | piece[-1])
        waiting.append(step[1] if step else self._last(self.states[state], piece[-1:]))
        ids += self._emitted(waiting)
        if len(self.states) > STATES or len(self.heads) > STATES:
            self._restart()
        return array("i", ids).tobytes()

    def _read(self, piece: bytes, state: int, ids: list[int], waiting: list[bytes]) -> tuple[int, list[int], list[bytes]]:
        """Read on from a state: the next state, the ids emitted so far and the last tokens at the places since."""
        ids, waiting, known = ids[:], waiting[:], self.steps.get
        for byte in piece:
            state, last, settled = known(state << 8 | byte) or self._step(state, byte)
            waiting.append(last)
            if settled:
                ids += self._emitted(waiting)
                waiting = []
        return state, ids, waiting

    def _emitted(self, waiting: list[bytes]) -> list[int]:
        """The ids on the path that ends at the last of the waiting places."""
        ids, at, ranks = [], len(waiting) - 1, self.vocabulary.ranks
        while at >= 0:
            token = waiting[at]
            ids.append(ranks[token])
            at -= len(token)
        ids.reverse()
        return ids

    def _last(self, state: tuple, byte: bytes) -> bytes:
        """The last token of the bytes read up to `state` and one more."""
        ranks, tokens, tail = self.vocabulary.ranks, self.vocabulary.tokens, state[0] + byte
        for i in range(1, len(state) - 2, 2):
            token = tail[-state[i] - 1:]
            if token in ranks and self.vocabulary.compatible(state[i + 1], token):
                return tokens[ranks[token]]  # the vocabulary's own copy, so that states share it
        # One place must fit, so the nearest needs no test if no other did.
        if byte not in ranks:
            raise ValueError(f"no token ends with the byte {byte}")
        return tokens[ranks[byte]]

    def _step(self, number: int, byte: int) -> tuple[int, bytes, bool]:
        """Make the transition of a state on `byte`: next state, last token, whether all before is settled."""
        state, read = self.states[number], bytes((byte,))
        last = self._last(state, read)
        tail, still = state[0] + read, []
        for i in range(1, len(state), 2):
            if tail[-state[i] - 1:] in self.prefixes:
                still += state[i] + 1, state[i + 1]
        rest = tail[-still[0]:] if still else b"", *still, 0, last
        after = self.numbers.setdefault(rest, len(self.states))
        if after == len(self.states):
            self.states.append(rest)
        step = self.steps[number << 8 | byte] = after, last, not still
        return step


class Decoder:
    """Turns ids back into text; characters split between tokens are held until complete."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = vocabulary.tokens

    def decode(self, ids: Sequence[int], at_once: int = 4096) -> str:
        """The text of `ids`, read in runs; bytes that are no UTF-8 become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [machine.decode(b"".join(map(self.tokens.__getitem__, ids[i:i + at_once])))
                 for i in range(0, len(ids), at_once)]
        return "".join([*parts, machine.decode(b"", final=True)])


@lru_cache(maxsize=1)
def coder(lines: str) -> tuple[Encoder, Decoder]:
    """The encoder and decoder of a vocabulary, kept by a Python worker from task to task."""
    vocabulary = Vocabulary(lines)
    return Encoder(vocabulary), Decoder(vocabulary)


def _shared(spark: SparkSession, path: str) -> Broadcast[str]:
    """A rank file, read from any path that Spark reads. It is a few MB at most."""
    return spark.sparkContext.broadcast(spark.read.text(path, wholetext=True).first()[0])


def encode(documents: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add `ids`, the token ids of each whole text, without special tokens. NULL and empty texts have none.

    With `decoded`, also add a column of that name, the text decoded from the ids again.
    """
    lines = _shared(documents.sparkSession, vocabulary)
    fields = [StructField(ids, ArrayType(IntegerType(), False))] + ([StructField(decoded, StringType())] if decoded else [])

    def prepare():
        encoder, decoder = coder(lines.value)

        def convert(value: str | None) -> tuple:
            found = encoder.encode(value)
            return (found, decoder.decode(found.tolist())) if decoded else (found,)
        return convert

    return map_texts(documents, text, fields, prepare)


def decode(tokens: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add `text`, decoded from the array column `ids`; NULL ids decode to an empty text."""
    lines = _shared(tokens.sparkSession, vocabulary)
    return map_texts(tokens, ids, [StructField(text, StringType())],
                     lambda: lambda value, decoder=coder(lines.value)[1]: (decoder.decode(value or []),))


def default_vocabulary() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def corpus_token_ids(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its token count and digests of ids and decoded text."""
    vocabulary = vocabulary or default_vocabulary()
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    return encode(documents, vocabulary, decoded="decoded").select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
