"""Score documents for toxicity by how well toxic and ordinary text compress them.

Two zstandard dictionaries are trained: one holds the words that toxic documents use far
more often than ordinary ones, the other those that ordinary documents use most. The
windows of a text are its words. Each is compressed with both dictionaries; a word that
toxic text describes in a few bytes and ordinary text does not speaks for toxicity. The
number of such windows, for two calibrated thresholds, gives the score by a logistic curve.

The model is trained from at most ``MAX_TRAIN`` labelled documents of each kind, chosen by
a hash of their id. Scoring reads every word of every text.

Defined results: null and empty texts have no windows and get the score of a text without
any toxic window; repeated rows each get their own score; other columns are not read.
Documents with more than one label count once for each.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.text import whole

MAX_TRAIN = 3000
MIN_USERS = 0.6  # times the square root of the number of toxic training documents: how many must use a toxic word
MIN_RATIO = 50  # times more common among toxic than among ordinary documents
MAX_DICTIONARY = 16384

# Text that follows each window. Both dictionaries end with it, so it costs nothing; the
# compressor finds no matches in the last bytes of its input and would else miss short words.
CARRIER = b"<window of words to be compared with both kinds of text>"


def windows(text: str) -> set[bytes]:
    """The distinct words of a text between blanks."""
    return {b" " + w + b" " for w in text.lower().encode("utf-8", "replace").split()}


def _compressor(words: list[bytes]) -> zstandard.ZstdCompressor:
    text = zstandard.ZstdCompressionDict(b"".join(words)[:MAX_DICTIONARY] + b"\0" + CARRIER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=5, window_log=15, hash_log=14, chain_log=14, search_log=4,
        write_content_size=False, write_dict_id=False, write_checksum=False)
    return zstandard.ZstdCompressor(dict_data=text, compression_params=how)


@dataclass
class Model:
    toxic_words: list[bytes]
    ordinary_words: list[bytes]
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def __post_init__(self):
        self._ready = None

    def __getstate__(self):
        return {**self.__dict__, "_ready": None}

    def __setstate__(self, state):
        self.__dict__.update(state)

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Per text: windows that the toxic dictionary describes much better, and those it describes nearly fully."""
        if self._ready is None:
            toxic, ordinary = _compressor(self.toxic_words), _compressor(self.ordinary_words)
            self._ready = toxic, ordinary, len(toxic.compress(CARRIER))
        toxic, ordinary, empty = self._ready
        kinds = [windows(t) for t in texts]
        strong, full = set(), set()
        for w in set().union(*kinds):
            by_toxic = len(toxic.compress(w + CARRIER)) - empty
            if by_toxic >= len(w) - 1:
                continue  # the toxic dictionary does not help at all
            gain = min(len(w), len(ordinary.compress(w + CARRIER)) - empty) - by_toxic
            if gain >= 4:
                strong.add(w)
            if gain >= 2 and by_toxic <= 3:
                full.add(w)
        return np.array([(len(k & strong), len(k & full)) for k in kinds], float).reshape(-1, 2)

    def scores(self, texts: list[str]) -> np.ndarray:
        x = np.log1p(self.evidence(texts))
        return 1 / (1 + np.exp(-(x @ np.array(self.weights[:2]) + self.weights[2])))


def fit(toxic: list[str], ordinary: list[str]) -> Model:
    """Train both dictionaries on one half of the texts and calibrate the score on the other."""
    if not toxic or not ordinary:
        return Model([], [], (0.0, 0.0, -5.0))
    half = lambda texts, k: texts[k::2] or texts
    in_toxic, in_ordinary = Counter(), Counter()
    for t in half(toxic, 0):
        in_toxic.update(windows(t))
    for t in half(ordinary, 0):
        in_ordinary.update(windows(t))
    n, m = len(half(toxic, 0)), len(half(ordinary, 0))
    ratio = {w: c / n / ((in_ordinary[w] + 0.5) / m) for w, c in in_toxic.items() if c >= max(2, MIN_USERS * n**0.5)}
    chosen = sorted((w for w, r in ratio.items() if r >= min(MIN_RATIO, m)), key=lambda w: (-in_toxic[w], w))
    common = sorted(in_ordinary, key=lambda w: (-in_ordinary[w], w))[: max(len(chosen), 1000)]
    model = Model(chosen, common)
    x = np.log1p(model.evidence(half(toxic, 1) + half(ordinary, 1)))
    y = np.repeat([1.0, 0.0], [len(half(toxic, 1)), len(half(ordinary, 1))])
    model.weights = tuple(map(float, logistic(np.column_stack((x, np.ones(len(x)))), y)))
    return model


def logistic(x: np.ndarray, y: np.ndarray, ridge: float | list[float] = 0.05, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton's method; the last column is the constant and is not shrunk."""
    w = np.zeros(x.shape[1])
    keep = np.diag(np.append(np.broadcast_to(ridge, x.shape[1] - 1), 1e-6))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + keep + 1e-9 * np.eye(len(w)), x.T @ (y - p) - keep @ w)
    return w


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_train: int = MAX_TRAIN) -> Model:
    """Fit a model to at most ``max_train`` labelled documents of each kind."""
    picked = None
    for kind in (1, 0):
        some = labels.where(F.col(label_col) == kind).select(id_col, F.lit(kind).alias("kind")).orderBy(F.xxhash64(id_col), id_col).limit(max_train)
        picked = some if picked is None else picked.unionAll(some)
    rows = docs.select(id_col, whole(F.col(text_col)).alias("t")).join(F.broadcast(picked), id_col).select(id_col, "kind", "t").collect()
    rows.sort()
    return fit([r["t"] for r in rows if r["kind"] == 1], [r["t"] for r in rows if r["kind"] == 0])


def score(text: Column, model: Model) -> Column:
    """Toxicity of a text from 0 to 1."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        out = [np.empty(0)]
        for i in range(0, len(texts), 500):  # few texts at a time, so that their words fit in memory
            out.append(model.scores(texts[i : i + 500].to_pylist()))
        return pa.array(np.concatenate(out))

    return of(whole(text))
