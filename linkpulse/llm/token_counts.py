"""Token counts of documents under a unigram model, from a trie of their words.

The unigram model splits a word into the vocabulary pieces with the highest
total score. The best split of a word's first i characters depends on those
characters alone, so words with a common beginning share that part of the
dynamic program. Distinct words are inserted in a trie whose nodes keep the
forward score of their prefix and the number of pieces behind it, and the count
at a word's last node serves every later occurrence. Each task keeps its own trie, so nothing is
shuffled and a document's count needs no second pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_START = "▁"


def zipf_scores(model_file: str) -> dict[str, float]:
    """Unigram scores for the pieces of a SentencePiece vocabulary.

    Vocabularies built by merging list their pieces from frequent to rare and
    hold no probabilities, so the piece of rank r gets the log-probability of
    Zipf's law, -log(r * H). Control and byte pieces are left out.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = [
        i
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    ids.sort(key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / r for r in range(1, len(ids) + 1)))
    return {model.id_to_piece(i): -math.log(r) - total for r, i in enumerate(ids, 1)}


class WordTrie:
    """Piece counts of distinct words, computed along the branches of their trie.

    Sorted words are the leaves of their trie from left to right. Stepping from
    one to the next keeps the forward scores of the letters both begin with and
    computes those of the new letters only, so every node is scored once and
    memory holds one branch. ``counts`` keeps the piece count at each word's
    last node.

    A letter outside the vocabulary costs one piece for each of its UTF-8
    bytes, scored below every vocabulary piece. Equal scores go to the split
    with fewer pieces.
    """

    def __init__(self, scores: dict[str, float], limit: int = 1_000_000) -> None:
        self.scores = scores  # held, so that no other vocabulary can take its id
        # Every ending of a piece, with the score of those that are pieces.
        self.endings: dict[str, float | None] = dict.fromkeys(p[i:] for p in scores for i in range(len(p)))
        self.endings.update(scores)
        self.byte_score = min(scores.values(), default=0.0) - 10.0
        self.limit = limit
        self.counts: dict[str, int] = {}

    def insert(self, words: set[str]) -> None:
        """Count the pieces of ``words``. Older words are forgotten beyond ``limit``."""
        if len(self.counts) + len(words) > self.limit:
            self.counts.clear()
        endings, byte_score, counts = self.endings, self.byte_score, self.counts
        scores, pieces = [0.0], [0]
        before = ""
        for word in sorted(words - counts.keys()):
            spelled = WORD_START + word
            shared = 0
            for a, b in zip(spelled, before):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], pieces[shared + 1 :]
            for end in range(shared + 1, len(spelled) + 1):
                best, fewest = -math.inf, 0
                for start in range(end - 1, -1, -1):
                    piece = spelled[start:end]
                    if piece not in endings:
                        break
                    score = endings[piece]
                    if score is not None:
                        score += scores[start]
                        if score > best or score == best and pieces[start] + 1 < fewest:
                            best, fewest = score, pieces[start] + 1
                if endings.get(spelled[end - 1]) is None:
                    size = len(spelled[end - 1].encode("utf-8", "surrogatepass"))
                    score = scores[-1] + size * byte_score
                    if score > best:
                        best, fewest = score, pieces[-1] + size
                scores.append(best)
                pieces.append(fewest)
            counts[word] = pieces[-1]
            before = spelled


_TRIES: dict[int, WordTrie] = {}


def count_tokens(docs: DataFrame, scores: dict[str, float], text_col: str = "text", keep: list[str] = ()) -> DataFrame:
    """Words and unigram tokens of every document.

    Words are what white space separates. Returns the columns in ``keep``
    followed by ``n_words`` and ``n_tokens``; other columns are not read. A null
    or empty text has no words and no tokens. Repeated rows are counted each.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(scores)  # as large as the tokenizer file
    kept = docs.select(F.struct(*[F.col(c) for c in keep], F.lit(0).alias("_")).alias("kept"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = vocabulary.value
        trie = _TRIES.get(id(model))
        if trie is None:
            _TRIES.clear()
            trie = _TRIES[id(model)] = WordTrie(model)
        for batch in batches:
            words, tokens, distinct = [], [], set()
            for text in batch.column("text"):
                distinct.update((text.as_py() or "").split())
            trie.insert(distinct)
            for text in batch.column("text"):
                found = (text.as_py() or "").split()
                words.append(len(found))
                tokens.append(sum(map(trie.counts.__getitem__, found)))
            columns = [batch.column("kept"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["kept", "n_words", "n_tokens"])

    schema = f"kept {kept.schema['kept'].dataType.simpleString()}, n_words bigint, n_tokens bigint"
    counted = kept.mapInArrow(count, schema)
    return counted.select(*[F.col("kept").getField(c).alias(c) for c in keep], "n_words", "n_tokens")
