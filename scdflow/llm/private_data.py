"""Personal data in texts: patterns, and a character-level BiLSTM with CRF transitions for what they miss.

The patterns find well-formed emails, IP addresses, payment cards and phone
numbers.  A small bidirectional LSTM reads characters, and a CRF on top of it
labels spans, so that spaced-out addresses, addresses with ``(at)`` for the
at-sign, numbers without a country code and cards with a wrong check digit are
found too.  It is trained in numpy on spans labelled by the patterns in a bounded
sample of the corpus, part of them rewritten into such irregular forms.

Every span of these kinds holds a digit or an at-sign, be it spelled out in
brackets; the network takes spelled-out signs for the signs.  It therefore reads all
characters within ``MARGIN`` of one, in overlapping windows; spans from different
windows of a text are then reconciled over the whole text.  Pattern matches always
stay, as do addresses spelled out in full; a labelled span is added where it overlaps
none.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scdflow.llm.rows import carried, unpacked
from scdflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Contexts of digits and at-signs that the network is trained on, and training passes over them.
SAMPLE_CONTEXTS = 1000
EPOCHS = 6
HIDDEN = 16
WINDOW, MARGIN = 96, 32
#: Windows read at once.
BATCH = 512

Span = tuple[str, int, int]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: At-signs and dots, also spelled out in brackets, as in ``ann (at) host [dot] com``.
_SPELLED_AT, _SPELLED_DOT = (r"[(\[{<] ?%s ?[)\]}>]" % word for word in ("[Aa][Tt]", "[Dd][Oo][Tt]"))
_SPELLED = re.compile(f"({_SPELLED_AT})|{_SPELLED_DOT}")
_AT, _DOT = re.compile(f"@|{_SPELLED_AT}"), re.compile(rf"\.|{_SPELLED_DOT}")
#: What stands before a spelled-out at-sign in an address, read backwards, and after it.
_SPELLED_DOT_BACK = r"[)\]}>] ?[Tt][Oo][Dd] ?[(\[{<]"
_SPELLED_LOCAL = re.compile(rf" ?[A-Za-z0-9._%+-]+(?: ?{_SPELLED_DOT_BACK} ?[A-Za-z0-9._%+-]+)*")
_SPELLED_DOMAIN = re.compile(rf" ?[A-Za-z0-9-]+(?:(?:\.| ?{_SPELLED_DOT} ?)[A-Za-z0-9-]+)+")
#: A digit or an at-sign.
MARK = f"(?:[0-9@]|{_SPELLED_AT})"
_MARK = re.compile(rf"[0-9@(\[{{<](?:(?<=[0-9@])|(?<=[(\[{{<]) ?[Aa][Tt] ?[)\]}}>])")  # the same, but faster to search for


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """All well-formed ``(kind, start, end)``, leftmost and non-overlapping for each kind, in time linear in the text."""
    spans: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:  # the characters before an @ are read backwards, up to the match or @ before it
        local = _LOCAL.match(text[free:at][::-1]).end()
        domain = _DOMAIN.match(text, at + 1) if local else None
        if domain:
            spans.append(("email", at - local, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return in_order(spans)


def spelled_out_emails(text: str) -> list[Span]:
    """Addresses whose at-sign, and maybe dots, are spelled out in brackets, in time linear in the text."""
    spans: list[Span] = []
    free = 0
    for m in _SPELLED.finditer(text):
        if m[1] and m.start() >= free:
            local, domain = _SPELLED_LOCAL.match(text[free:m.start()][::-1]), _SPELLED_DOMAIN.match(text, m.end())
            free = m.end()
            if local and domain:
                spans.append(("email", m.start() - len(local[0].rstrip(" ")), domain.end()))
                free = domain.end()
    return spans


def in_order(spans: list[Span]) -> list[Span]:
    """Spans by start, then kind."""
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


_CLASSES = "\0a0A é@.+-()_%=\":/,\n*"
_TAGS = 1 + 2 * len(KINDS)  # outside; first and further characters of each kind


def character_classes(text: str) -> np.ndarray:
    """A small number for each character: letters, digits and other characters by kind, common marks each for itself.

    A spelled-out at-sign or dot has the number of the sign all along.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    table = np.full(128, _CLASSES.index("*"), dtype=np.int64)
    table[48:58], table[65:91], table[97:123] = 2, 3, 1
    for i, mark in enumerate(_CLASSES):
        if not mark.isalnum() and mark != "\0":
            table[ord(mark)] = i
    classes = np.where(codes < 128, table[np.minimum(codes, 127)], _CLASSES.index("é"))
    for m in _SPELLED.finditer(text):
        classes[m.start():m.end()] = _CLASSES.index("@" if m[1] else ".")
    return classes


class SpanTagger:
    """A bidirectional LSTM over character classes with a linear-chain CRF over span tags."""

    def __init__(self, seed: int = 5):
        rng, h = np.random.default_rng(seed), HIDDEN
        self.p = {f"{name}{side}": rng.normal(0, 0.3, shape) for side in "fb"
                  for name, shape in (("in", (len(_CLASSES), 4 * h)), ("rec", (h, 4 * h)))}
        self.p |= {"out": rng.normal(0, 0.3, (2 * h, _TAGS)), "bias": np.zeros(_TAGS), "move": np.zeros((_TAGS, _TAGS))}

    def _read(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states of one direction, by step, and what the way back needs."""
        n, steps, h = len(x), x.shape[1], HIDDEN
        state, cell, states, trace = np.zeros((n, h)), np.zeros((n, h)), np.zeros((steps, n, h)), []
        order = range(steps) if side == "f" else range(steps - 1, -1, -1)
        for t in order:
            z = self.p["in" + side][x[:, t]] + state @ self.p["rec" + side]
            gates = 0.5 + 0.5 * np.tanh(0.5 * z[:, :3 * h])
            new = np.tanh(z[:, 3 * h:])
            before, cell = cell, gates[:, h:2 * h] * cell + gates[:, :h] * new
            squashed = np.tanh(cell)
            trace.append((t, state, before, gates, new, squashed))
            state = gates[:, 2 * h:] * squashed
            states[t] = state
        return states, trace

    def _read_back(self, x: np.ndarray, side: str, trace: list, d_states: np.ndarray, grads: dict) -> None:
        h = HIDDEN
        d_state, d_cell, d_inputs = np.zeros((len(x), h)), np.zeros((len(x), h)), np.zeros((x.shape[1], len(x), 4 * h))
        for t, state, before, gates, new, squashed in reversed(trace):
            d_state = d_state + d_states[t]
            take, keep, show = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
            d_cell = d_cell + d_state * show * (1 - squashed ** 2)
            d_gates = np.hstack((d_cell * new, d_cell * before, d_state * squashed)) * gates * (1 - gates)
            dz = np.hstack((d_gates, d_cell * take * (1 - new ** 2)))
            d_inputs[t] = dz
            grads["rec" + side] += state.T @ dz
            d_state, d_cell = dz @ self.p["rec" + side].T, d_cell * keep
        grads["in" + side] += np.eye(len(_CLASSES))[x.T.ravel()].T @ d_inputs.reshape(-1, 4 * h)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict:
        """Gradients of the tags' negative log-likelihood, for each window."""
        (ahead, trace_f), (back, trace_b) = self._read(x, "f"), self._read(x, "b")
        states = np.concatenate((ahead, back), axis=2)
        score = states @ self.p["out"] + self.p["bias"]
        fit, move, steps = np.exp(score - score.max(axis=2, keepdims=True)), np.exp(self.p["move"]), x.shape[1]
        forward, backward, scale = np.zeros_like(fit), np.ones_like(fit), np.ones((steps, len(x), 1))
        for t in range(steps):
            forward[t] = fit[t] * (forward[t - 1] @ move if t else 1.0)
            scale[t] = forward[t].sum(axis=1, keepdims=True)
            forward[t] /= scale[t]
        for t in range(steps - 2, -1, -1):
            backward[t] = (fit[t + 1] * backward[t + 1]) @ move.T / scale[t + 1]
        off = forward * backward
        expected = sum(forward[t - 1].T @ (fit[t] * backward[t] / scale[t]) for t in range(1, steps)) * move
        np.subtract.at(off, (np.arange(steps)[:, None], np.arange(len(x))[None, :], y.T), 1)
        np.subtract.at(expected, (y[:, :-1], y[:, 1:]), 1)
        grads = {k: np.zeros_like(v) for k, v in self.p.items()}
        grads |= {"out": np.einsum("tnh,tnk->hk", states, off), "bias": off.sum(axis=(0, 1)), "move": expected}
        d_states = off @ self.p["out"].T
        self._read_back(x, "f", trace_f, d_states[:, :, :HIDDEN], grads)
        self._read_back(x, "b", trace_b, d_states[:, :, HIDDEN:], grads)
        return {k: g / len(x) for k, g in grads.items()}

    def fit(self, x: np.ndarray, y: np.ndarray, epochs: int = EPOCHS) -> None:
        """Adam on windows of character classes ``x`` and tags ``y``."""
        rng, step = np.random.default_rng(3), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for epoch in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(x), 48):
                step += 1
                for k, g in self._gradients(x[order[at:at + 48]], y[order[at:at + 48]]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    rate = 0.03 / (1 + 0.3 * epoch)
                    self.p[k] -= rate * mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)

    def tags(self, x: np.ndarray) -> np.ndarray:
        """The most likely tag sequence of each window."""
        states = np.concatenate((self._read(x, "f")[0], self._read(x, "b")[0]), axis=2)
        score = states @ self.p["out"] + self.p["bias"]
        best, came = score[0], np.zeros(score.shape, dtype=np.int8)
        for t in range(1, len(score)):
            paths = best[:, :, None] + self.p["move"][None]
            came[t] = paths.argmax(axis=1)
            best = paths.max(axis=1) + score[t]
        out = np.zeros((len(score), len(x)), dtype=np.int64)
        out[-1] = best.argmax(axis=1)
        for t in range(len(score) - 1, 0, -1):
            out[t - 1] = came[t][np.arange(len(x)), out[t]]
        return out.T


def _tags_of(length: int, spans: list[Span]) -> np.ndarray:
    tags = np.zeros(length, dtype=np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def _irregular(text: str, spans: list[Span], turn: int) -> tuple[str, list[Span]]:
    """The text with its spans rewritten into forms the patterns don't know, and where these stand."""
    parts, moved, last, at = [], [], 0, 0
    for kind, start, end in spans:
        if start < last:
            continue
        own = text[start:end]
        if kind == "email":
            own = own.replace(".", (".", ".", " (dot) ", " [dot] ")[turn % 4]).replace("@", (" @ ", " (at) ", " [at] ", "(at)")[turn // 4 % 4])
        elif kind == "phone":
            own = re.sub(r"^\+[0-9]+[ -]?", "", own) or own
            own = own.replace("(", "").replace(") ", "-") if turn % 2 else own
        elif kind == "card" and " " not in own:
            own = (" ", "-")[turn % 2].join(own[i:i + 4] for i in range(0, len(own), 4))
        parts += [text[last:start], own]
        at += start - last
        moved.append((kind, at, at + len(own)))
        at, last = at + len(own), end
    return "".join([*parts, text[last:]]), moved


def _card_like(text: str, spans: list[Span]) -> list[Span]:
    """Numbers as long as a card's, whatever their check digit."""
    covered = _Covered(spans)
    return [("card", *m.span()) for m in _CARD.finditer(text) if 14 <= len(_digits(m[0])) <= 19 and not covered.meets(*m.span())]


class _Covered:
    """The places that spans cover, as sorted stretches apart from each other, so that one look tells whether another span meets any."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda s: s[1]):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        at = bisect_right(self.ends, start)
        return at < len(self.ends) and self.starts[at] < end

    def add(self, start: int, end: int) -> None:
        """Cover a stretch that meets no other."""
        at = bisect_right(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def fit_span_tagger(docs: DataFrame) -> SpanTagger | None:
    """A tagger trained on ``SAMPLE_CONTEXTS`` contexts of digits and at-signs; none if there are none.

    They come from as many different texts, the first by their hash, one from each
    before a second from any.
    """
    marked = docs.select("text", F.xxhash64("text").alias("turn")).filter(F.col("text").rlike(MARK))
    turns = marked.select("turn").distinct().orderBy("turn").limit(SAMPLE_CONTEXTS)
    last = turns.agg(F.max("turn")).first()[0]
    near = F.regexp_extract_all("text", F.lit("(?s).{0,30}?" + MARK + ".{0,60}"), F.lit(0))
    # explode_outer, as Spark would look for contexts in all texts first to filter those that explode drops
    contexts = marked.filter(F.col("turn") <= F.lit(last)).select("turn", F.explode_outer(near).alias("context"))
    contexts = contexts.filter("context is not null").distinct()
    by_hash = Window.partitionBy("turn").orderBy(F.xxhash64("context"), "context")
    contexts = contexts.withColumn("nth", F.row_number().over(by_hash)).orderBy("nth", F.xxhash64("context"), "context")
    sample = [r.context for r in contexts.limit(SAMPLE_CONTEXTS).collect()]
    if not sample:
        return None
    x, y = np.zeros((2 * len(sample), WINDOW), dtype=np.int64), np.zeros((2 * len(sample), WINDOW), dtype=np.int64)
    for i, text in enumerate(sample):
        spans = pattern_spans(text)
        spans = in_order(spans + _card_like(text, spans) + spelled_out_emails(text))
        for k, (form, places) in enumerate(((text, spans), _irregular(text, spans, i))):
            classes = character_classes(form)[:WINDOW]
            x[2 * i + k, :len(classes)] = classes
            y[2 * i + k, :len(classes)] = _tags_of(max(len(form), WINDOW), places)[:len(classes)]
    tagger = SpanTagger()
    tagger.fit(x, y)
    return tagger


def _windows(text: str) -> list[int]:
    """Starts of overlapping windows over everything near a digit or an at-sign."""
    starts, covered = [], 0
    for m in _MARK.finditer(text):
        if m.start() + MARGIN > covered or not starts:
            begin = max(0, m.start() - MARGIN, covered - WINDOW // 2 if starts and m.start() - MARGIN < covered else 0)
            starts.append(begin)
            covered = begin + WINDOW
    return starts


def _plausible(kind: str, own: str) -> bool:
    """Whether a labelled span has what its kind can't do without."""
    n = len(_digits(own))
    return {"email": bool(_AT.search(own) and _DOT.search(own)), "ip": own.count(".") == 3 and n >= 4, "card": 14 <= n <= 19, "phone": 10 <= n <= 15}[kind]


def _reconciled(text: str, found: list[Span], sure: list[Span]) -> list[Span]:
    """Spans of one kind that overlap become one; then longer ones go before shorter, and ``sure`` ones before all."""
    joined: list[Span] = []
    for kind, start, end in sorted(found):
        if joined and joined[-1][0] == kind and start < joined[-1][2]:
            joined[-1] = (kind, joined[-1][1], max(end, joined[-1][2]))
        else:
            joined.append((kind, start, end))
    kept: list[Span] = []
    covered = _Covered(sure)
    for kind, start, end in sorted(joined, key=lambda s: (s[1] - s[2], s[1], s[0])):
        own = text[start:end]
        start, end = start + len(own) - len(own.lstrip()), end - len(own) + len(own.rstrip())
        if _plausible(kind, text[start:end]) and not covered.meets(start, end):
            kept.append((kind, start, end))
            covered.add(start, end)
    return kept


def find_spans(texts: list[str | None], tagger: SpanTagger | None) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and the further ones: spelled-out addresses and what only the tagger finds."""
    sure = [pattern_spans(t) if t and _MARK.search(t) else [] for t in texts]
    found: list[list[Span]] = [[] for _ in texts]
    windows = ((i, at) for i, t in enumerate(texts) if t and tagger for at in _windows(t))
    batch: list[tuple[int, int]] = []

    def read() -> None:
        x = np.zeros((len(batch), WINDOW), dtype=np.int64)
        for row, (i, at) in zip(x, batch):
            classes = character_classes(texts[i][at:at + WINDOW])
            row[:len(classes)] = classes
        for (i, at), tags in zip(batch, tagger.tags(x)):
            kinds = (tags + 1) // 2
            starts = np.flatnonzero((kinds > 0) & ((tags % 2 == 1) | (np.concatenate(([0], kinds[:-1])) != kinds)))
            for start in starts:
                end = start + 1
                while end < WINDOW and tags[end] == 2 * kinds[start]:
                    end += 1
                found[i].append((KINDS[kinds[start] - 1], at + int(start), min(at + int(end), len(texts[i]))))

    for window in windows:
        batch.append(window)
        if len(batch) == BATCH:
            read()
            batch = []
    if batch:
        read()
    spelled = []
    for t, s in zip(texts, sure):
        covered = _Covered(s)
        spelled.append([e for e in spelled_out_emails(t or "") if not covered.meets(*e[1:])])
    return [(s, e + _reconciled(t or "", f, s + e)) for t, f, s, e in zip(texts, found, sure, spelled)]


def _spelled(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in in_order(spans))


def _over_texts(docs: DataFrame, tagger: SpanTagger | None, schema: str, use: Callable) -> DataFrame:
    """Each row of ``docs`` as ``row`` with ``found``, made by ``use(text, pattern spans, further spans)``."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(schema)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [column.split()[0] for column in schema.split(", ")]
        for batch in batches:
            texts = [t or "" for t in batch]
            yield pd.DataFrame([use(t, *spans) for t, spans in zip(texts, find_spans(texts, shared.value))], columns=names)

    return docs.select(carried(docs), scan(F.col("text")).alias("found"))


def find_private_data(docs: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """``(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans)`` for each row of ``docs``.

    The counts and the checksum are those of the pattern matches, ``spans`` lists
    all spans as ``kind:start:end`` in characters.  A null text is an empty one.
    """
    def report(text: str, sure: list[Span], further: list[Span]) -> tuple:
        return (*(sum(s[0] == kind for s in sure) for kind in KINDS), hashlib.sha256(_spelled(sure).encode()).hexdigest(), _spelled(sure + further))

    schema = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return _over_texts(docs.select("doc_id", "text"), tagger, schema, report).select("row.doc_id", "found.*")


def redact_private_data(docs: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; overlapping spans become one.

    Null texts stay null; ``n_chars``, if there, follows the text.
    """
    def redact(text: str, sure: list[Span], further: list[Span]) -> tuple:
        parts, last = [], 0
        for kind, start, end in in_order(sure + further):
            if start >= last:
                parts += [text[last:start], f"<{kind.upper()}>"]
            last = max(last, end)
        return ("".join([*parts, text[last:]]),)

    clean = _over_texts(docs, tagger, "text string", redact)
    text = F.when(F.col("row.text").isNotNull(), F.col("found.text"))
    results = {"text": text}
    if "n_chars" in docs.columns:
        results["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return unpacked(clean, results)


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return find_private_data(docs, fit_span_tagger(docs))
