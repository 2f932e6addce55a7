"""Count the tokens of texts by byte-pair merging, without building the tokens.

The counter reads a SentencePiece BPE model with byte fallback.  A text's
symbols are its characters; a heap holds the adjacent pairs that form a
vocabulary piece, and the pair of lowest rank is merged again and again, the
leftmost first among equals.  The count is the number of symbols minus the
merges, plus the further bytes of characters the vocabulary lacks.

No piece holds a space after another character, so words are counted one by
one and their counts are kept for the next texts.  The count of a null or
empty text is 0.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.errors import InvalidInputError
from tillsight.executor import ship_by_value

ship_by_value(__name__)

#: Word counts kept by one task; a fuller table starts anew.
KEPT_WORDS = 1_000_000
SPACE = "▁"


def default_model() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_ranks(model_file: str) -> dict[str, float]:
    """Merge rank of every ordinary piece of a SentencePiece model; the lowest merges first."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    ids = [i for i in range(model.get_piece_size()) if not any(test(i) for test in special)]
    ranks = {model.id_to_piece(i).replace(SPACE, " "): -model.get_score(i) for i in ids}
    if any(" " in piece.lstrip(" ") or not ranks.keys() >= set(piece) for piece in ranks) or model.encode("Ⅷ", out_type=int) == [model.unk_id()]:
        raise InvalidInputError("the model must keep words apart and spell unknown characters in bytes")
    return ranks


class WordCounts(dict):
    """Tokens of each word with the space before it; a missing word is counted when asked for."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        order = {r: i for i, r in enumerate(sorted(set(ranks.values())))}
        self.ranks = {piece: order[r] for piece, r in ranks.items()}
        self.unknown = re.compile("[^" + "".join(map(re.escape, {c for piece in ranks for c in piece})) + "]").findall
        self.joins = {piece[i : i + 2] for piece in ranks for i in range(len(piece) - 1)}
        self.parts: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        text, joins, parts = " " + word, self.joins, self.parts
        # No merge crosses two characters that stand side by side in no piece.
        cuts = [i for i in range(1, len(text)) if text[i - 1 : i + 1] not in joins]
        total = start = 0
        for i in (*cuts, len(text)):
            part = text[start:i]
            n = parts.get(part)
            if n is None:
                n = parts[part] = self.merge(part)
            total += n
            start = i
        self[word] = total
        return total

    def merge(self, text: str) -> int:
        """Tokens of ``text``: its symbols minus the merges."""
        rank_of, n = self.ranks.get, len(text)
        # Heap entries are one number: rank, start and end of the pair.  Short texts need few bits.
        width = 20 if n < 1 << 20 else 40
        place, above = (1 << width) - 1, 2 * width
        heap = [r << above | i << width | i + 2 for i in range(n - 1) if (r := rank_of(text[i : i + 2])) is not None]
        merges = 0
        if heap:
            # Linked list of symbols: where the symbol at a start ends, and where the one at an end starts.
            ends, starts = list(range(1, n + 1)), list(range(-1, n))
            heapify(heap)
            while heap:
                pair = heappop(heap)
                left, end = pair >> width & place, pair & place
                right = ends[left]
                if right >= end or not right or ends[right] != end:
                    continue  # one of the two symbols has been merged with another
                merges += 1
                ends[left], ends[right], starts[end] = end, 0, left
                if left and (r := rank_of(text[(before := starts[left]) : end])) is not None:
                    heappush(heap, r << above | before << width | end)
                if end < n and (r := rank_of(text[left : (after := ends[end])])) is not None:
                    heappush(heap, r << above | left << width | after)
        return n - merges + sum(len(c.encode()) - 1 for c in self.unknown(text))

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if text[0] == " " or "  " in text:
            words = [run[1:] for run in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        if len(self) > KEPT_WORDS:
            self.clear()
        if len(self.parts) > KEPT_WORDS:
            self.parts.clear()
        return sum(map(self.__getitem__, words))


def token_count(text: Column, ranks: dict[str, float]) -> Column:
    """Number of tokens of each text."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordCounts(ranks)
        for texts in batches:
            yield pd.Series([words.count(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, UTF-8 bytes, tokens and whether the tokens exceed ``limit``, one row per row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_count(text, load_ranks(model_file)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
