"""Count the tokens of text with a compiled transducer, without making the tokens.

Frequent words become a deterministic transducer over characters whose transitions say
how many tokens they add.  A slice of many documents is cut into equal chunks that all
run at once.  White space returns every state to the start, and no compiled word is as
long as a chunk, so a chunk leads every entry state to the same exit state: composing
the chunks' state maps hands each chunk the exit of the one before, and a prefix sum of
the annotated counts gives every word's tokens.  Words that the transducer doesn't know
are counted exactly by the tokenizer's own merges.

Nulls: a null text is an empty text with no bytes and no tokens.  Repeated rows are
counted each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslag.llm.automaton import compile_words, frequent_words
from buslag.llm.lexicon import share_array
from buslag.llm.tokenfiles import text_slices
from buslag.llm.wordids import piece_encoder

TRANSDUCER_WORDS = 50_000
LONGEST_WORD = 32
CHUNK = 256
MOST_TOKENS = 15
SYMBOLS = 250  # words with rarer characters are left to the exact merges
# Unicode's White_Space characters.
SPACES = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
UNKNOWN, SPACE, FIRST = 0, 1, 2  # symbol classes; those of letters follow
_OPEN: dict[str, "Transducer"] = {}


def transducer_array(words: list[str], counts: list[int]) -> np.ndarray:
    """Flat table: sizes, the symbols, the end weights, then a row of cells for each state.

    A cell holds the next state's first cell times 16 plus the tokens added.  State 0 is
    the start and state 1 the dead end.
    """
    common = {c for c, _ in Counter(chain.from_iterable(words)).most_common(SYMBOLS)}
    kept = [(w, n) for w, n in zip(words, counts) if n <= MOST_TOKENS and common.issuperset(w)]
    graph = compile_words([w for w, _ in kept], [n for _, n in kept])
    symbols = sorted(map(ord, common))
    code = {c: FIRST + k for k, c in enumerate(symbols)}
    width, n = FIRST + len(symbols), len(graph.finals) + 1
    number = [*range(2, n), 0]
    cells = np.full((n, width), width * 16, np.int64)
    cells[:, SPACE] = 0
    ends = np.full(n, -1)
    for state, (final, edges) in enumerate(zip(graph.finals, graph.edges)):
        if final is not None:
            ends[number[state]] = final + graph.offset
        for symbol, weight, target in edges:
            cells[number[state], code[ord(symbol)]] = number[target] * width * 16 + weight
    return np.concatenate([[len(symbols), n], symbols, ends, cells.ravel()]).astype(np.int32)


class Transducer:
    def __init__(self, data: np.ndarray):
        n_symbols, n = int(data[0]), int(data[1])
        self.width = FIRST + n_symbols
        self.ends, self.cells = data[2 + n_symbols:2 + n_symbols + n], data[2 + n_symbols + n:]
        self.classes = np.zeros(0x110000, np.uint8)
        self.classes[SPACES] = SPACE
        self.classes[data[2:2 + n_symbols]] = np.arange(FIRST, self.width)

    def run(self, classes: np.ndarray) -> np.ndarray:
        """The cell taken at each character; the text must end with white space."""
        lanes = -(-len(classes) // CHUNK)
        symbols = np.full(lanes * CHUNK, SPACE, np.uint8)
        symbols[:len(classes)] = classes
        symbols = np.ascontiguousarray(symbols.reshape(lanes, CHUNK).T)
        taken = np.empty((CHUNK, lanes), np.int32)
        state = np.zeros(lanes, np.int32)
        for step in range(CHUNK):
            np.take(self.cells, state + symbols[step], out=taken[step], mode="clip")
            state = taken[step] >> 4
        # Compose the state maps: each chunk is entered where the one before was left.
        lane = np.arange(1, lanes)
        state = state[:-1]
        for step in range(CHUNK):
            inside = (state != 0) & (symbols[step, lane] != SPACE)
            lane, state = lane[inside], state[inside]
            if not len(lane):
                break
            cell = self.cells[state + symbols[step, lane]]
            taken[step, lane] = cell
            state = cell >> 4
        return taken.T.ravel()[:len(classes)]

    def count(self, texts: list[str], merger) -> np.ndarray:
        """Tokens of each text."""
        joined = "\n".join(texts) + "\n"
        classes = self.classes[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        taken = self.run(classes)
        space = classes == SPACE
        last = np.flatnonzero(~space[:-1] & space[1:])
        first = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
        added = np.cumsum(taken & 15, dtype=np.int64)
        end = self.ends[(taken[last] >> 4) // self.width]
        tokens = added[last] - added[first] + (taken[first] & 15) + end
        for k in np.flatnonzero(end < 0).tolist():
            tokens[k] = len(merger.piece(joined[first[k]:last[k] + 1])) >> 2
        stops = np.cumsum([len(t) + 1 for t in texts])
        total = np.concatenate([[0], np.cumsum(tokens)])[np.searchsorted(first, np.concatenate([[0], stops]))]
        return np.diff(total)


def _open(name: str) -> Transducer:
    if name not in _OPEN:
        _OPEN.clear()
        _OPEN[name] = Transducer(np.load(SparkFiles.get(name), mmap_mode="r"))
    return _OPEN[name]


def _count(name: str, tokenizer: str):
    def count(batches):
        transducer, merger = _open(name), piece_encoder(tokenizer)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                tokens = transducer.count(batch.column("text").to_pylist(), merger)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("n_bytes"), pa.array(tokens, pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])
    return count


def count_tokens(documents: DataFrame, tokenizer: str, words: int = TRANSDUCER_WORDS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text."""
    merger = piece_encoder(tokenizer)
    frequent = frequent_words(documents, words, LONGEST_WORD)
    counts = [len(merger.piece(w)) >> 2 for w in frequent]
    name = share_array(documents.sparkSession, transducer_array(frequent, counts), "transducer")
    text = F.coalesce("text", F.lit(""))
    return (documents.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
            .mapInArrow(_count(name, tokenizer), f"doc_id {dict(documents.dtypes)['doc_id']}, n_bytes long, n_tokens long"))
