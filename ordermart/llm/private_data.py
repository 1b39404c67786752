"""Finding personal data: mail and network addresses, card and phone numbers.

Fixed patterns find what is written in the usual way. A skip-chain conditional random field
adds what they miss. Its nodes are mentions: whatever looks like an address or a longer
number. Neighbouring mentions are linked, and so are distant ones that are alike, such as a
full phone number and its last digits, or a mail address and its user name. Loopy message
passing then carries labels along the links: digits that could be anything count as a phone
number once the text has the whole number elsewhere. What the patterns found is fixed.

The field is trained piece by piece on a bounded number of documents, into which made-up
entries are written in usual and unusual forms, together with numbers of other kinds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import text as texts

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)  # the label of everything else
#: Documents to train on, and mentions of its own that each may contribute.
TRAINING_DOCS = 300
OWN_MENTIONS = 20
#: How sure the field must be to add a span.
SURE = 0.9
ROUNDS = 10
STEPS = 120
FEATURES = 2048

# Runs are matched without going back, so that very long ones take linear time.
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
USER = re.compile(r"[A-Za-z0-9._%+-]++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Mentions: an address with any sign for "at", and digits with up to two signs in between.
ADDRESS = re.compile(r"(?<![\w.%+-])([\w.%+-]++)(@|[(\[]at[)\]]| @ | [(\[]at[)\]] )([\w-]++(?:\.[\w-]++)*+)")
NUMBER = re.compile(r"[+(]{0,2}[0-9](?:[ ./()-]{0,2}[0-9])*+")
ANY = re.compile(r"[0-9@]|[(\[]at[)\]]")


def valid_card(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    odd, even = map(int, digits[-1::-2]), (2 * int(d) for d in digits[-2::-2])
    return (sum(odd) + sum(d - 9 if d > 9 else d for d in even)) % 10 == 0


def digits_of(value: str) -> str:
    return "".join(re.findall("[0-9]+", value))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of what the patterns find, in that order."""
    out, last, at = [], 0, text.find("@")
    ends = {m.end(): m.start() for m in USER.finditer(text) if text[m.end():m.end() + 1] == "@"} if at >= 0 else {}
    while at >= 0:
        start, domain = max(last, ends.get(at, at)), DOMAIN.match(text, at)
        if start < at and domain:
            out.append((0, start, domain.end()))
            last = domain.end()
        at = text.find("@", at + 1)
    for m in IP.finditer(text):
        if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split("."))):
            out.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() < 38 and 13 <= len(digits := digits_of(m[0])) <= 19 and valid_card(digits):
            out.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            out.append((3, *m.span()))
    return out


class Mention(NamedTuple):
    start: int
    end: int
    key: str  # alike mentions have the same
    features: list[int]


def mentions(text: str) -> list[Mention]:
    """All mentions of a text, in order. Each has the same number of features."""
    found, users = [], set()

    def add(start: int, end: int, key: str, form: str, *more: str) -> None:
        before = text[max(0, start - 40):start].split()
        word = before[-1].lower().strip(".,:;()\"'") if before else ""
        sides = [("a" if c.isalpha() else " " if c.isspace() else c) for c in (text[max(0, start - 1):start] or " ", text[end:end + 1] or " ")]
        names = (form, *more, f"{form} after {sides[0]}", f"{form} before {sides[1]}", f"word {word}")
        found.append(Mention(start, end, key, [crc32(f"{i} {n}".encode("utf-8", "replace")) % FEATURES for i, n in enumerate(names)]))

    for m in ADDRESS.finditer(text):
        user, sign, domain = m.groups()
        if any(c.isalpha() for c in user) and re.search("[0-9._]", user):
            users.add(user.lower())
        tail = domain.rpartition(".")
        add(*m.span(), user.lower(), "address", f"sign {sign}", f"dots {min(2, domain.count('.'))} {tail[2].isalpha()}",
            f"letters {any(c.isalpha() for c in user)}")
    starts = {m.start for m in found}
    if users:  # user names on their own
        for m in USER.finditer(text):
            name = m[0].rstrip(".").lower()
            if name in users and m.start() not in starts:
                add(m.start(), m.start() + len(name), name, "user", "-", "-", "-")
    for m in NUMBER.finditer(text):
        value = m[0]
        digits = digits_of(value)
        if len(digits) >= 7:
            groups = " ".join(re.sub("[0-9]+", lambda g: str(len(g[0])), value).split()) if len(value) < 40 else "long"
            parts = re.findall("[0-9]+", value) if len(value) < 40 else []
            small = len(parts) == 4 and all(int(p) < 256 for p in parts)
            add(*m.span(), digits[-7:], "number", f"digits {min(20, len(digits))}", f"form {groups}" if not small else "four small parts",
                f"check {13 <= len(digits) <= 19 and valid_card(digits)}")
    return sorted(found)


def links(found: list[Mention]) -> list[tuple[int, int, int]]:
    """Pairs of neighbouring (0) and of alike mentions (1). Each is linked to the next one
    like it, so that links grow with the mentions, however often one is repeated."""
    out, last = [(i - 1, i, 0) for i in range(1, len(found))], {}
    for i, mention in enumerate(found):
        if mention.key in last:
            out.append((last[mention.key], i, 1))
        last[mention.key] = i
    return out


def labels(found: list[Mention], spans: list[tuple[int, int, int]]) -> list[int]:
    """The kind of span that each mention touches, or ``NONE``."""
    out, order, first = [], sorted((start, end, kind) for kind, start, end in spans), 0
    for mention in found:
        while first < len(order) and order[first][1] <= mention.start:
            first += 1
        touched = [kind for start, end, kind in order[first:first + 2 * len(KINDS)] if start < mention.end and mention.start < end]
        out.append(touched[0] if touched else NONE)
    return out


# Made-up entries to train on; each # is a random digit. Entries are repeated in the
# short form given last, or as they are.
USUAL = [
    (3, "+1 (###) ###-####", "###-####"), (3, "(###) ###-####", "###-####"), (3, "###-###-####", "### ####"), (3, "### ### ####", ""),
    (3, "###.###.####", ""), (2, "#### #### #### ####", ""), (2, "################", ""), (2, "####.####.####.####", ""), (2, "####/####/####/####", ""),
    (1, "1##.1##.##.1##", ""), (1, "1##-1##-1##-1##", ""), (0, "user.##@mail#.example.com", "user.##"), (0, "u#ser@example.org", "u#ser"),
    (0, "user.## (at) mail#.example.com", "user.##"), (0, "user@example", ""), (0, "user##[at]example.com", ""), (0, "some.user @ example.com", ""),
]
OTHER = [
    "20##-0#-1#", "1#.0#.20##", "20##/0#/2#", *["###-####", "### ####"] * 4, "#######", "########", "#########", "##########", "############", "# ### ###",
    "#######.##", "## ### ###", "1#.##.#.####", "################", "#### #### #### ####", "#########################", "# @ #.##", "##.##.## - ##.##.##",
]


def written(words: list[str], rng: np.random.Generator) -> tuple[str, list[tuple[int, int, int]]]:
    """A text with made-up entries among its words, and their spans."""
    def fill(form: str) -> str:
        return "".join(str(rng.integers(10)) if c == "#" else c for c in form)

    extra = []
    for kind, form, short in USUAL:
        value = fill(form)
        if kind == 2:  # the check digit
            value = next(v for d in range(10) if valid_card(digits_of(v := f"{value[:-1]}{d}")))
        extra.append((kind, value))
        if short:
            extra.append((kind, value[-len(short):] if kind == 3 else value[:len(short)]))
        elif rng.integers(2):
            extra.append((kind, value))
    for form in OTHER:
        value = fill(form)
        if form.count("#") != 16 or not valid_card(digits_of(value)):
            extra += [(NONE, value)] * int(rng.integers(1, 3))  # numbers of other kinds are repeated too
    places = np.sort(rng.integers(0, len(words) + 1, len(extra)))
    out, spans, at, last = [], [], 0, 0
    for place, number in zip(places.tolist(), rng.permutation(len(extra)).tolist()):
        kind, value = extra[number]
        gap = " ".join([*words[last:place], ""]) or "and "
        out += [gap, value, " and "]
        if kind != NONE:
            spans.append((kind, at + len(gap), at + len(gap) + len(value)))
        at, last = at + len(gap) + len(value) + 5, place
    return "".join([*out, " ".join(words[last:])]), spans


class Field(NamedTuple):
    """Potentials: of a label by feature, and of two linked labels by the kind of link."""

    nodes: np.ndarray
    pairs: np.ndarray


def fit(docs: DataFrame) -> Field | None:
    """Trains the field on the documents of ``TRAINING_DOCS`` ids, in the order of their hashes."""
    chosen = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = [r.doc_id for r in chosen.limit(TRAINING_DOCS).collect()]
    if not ids:
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text, made = written((text or "").split()[:2000], np.random.default_rng(key % 2**63))
                found = mentions(text)
                label = labels(found, made + base_spans(text))
                pairs = np.zeros((2, NONE + 1, NONE + 1), np.int64)
                for i, j, kind in links(found):
                    pairs[kind, label[i], label[j]] += 1
                keep = 2 * len(USUAL + OTHER) + OWN_MENTIONS
                yield pa.RecordBatch.from_pylist([{
                    "features": [f for m in found[:keep] for f in m.features], "labels": label[:keep], "pairs": pairs.ravel().tolist(),
                }], pa.schema([(c, pa.list_(pa.int64())) for c in ("features", "labels", "pairs")]))

    rows = docs.where(F.col("doc_id").isin(ids)).select("doc_id", "text").dropDuplicates(["doc_id"]).mapInArrow(
        run, "features array<long>, labels array<long>, pairs array<long>"
    ).orderBy("features").toArrow()
    label = np.concatenate([np.array(v, np.int64) for v in rows.column("labels").to_pylist()])
    features = np.concatenate([np.array(v, np.int64) for v in rows.column("features").to_pylist()]).reshape(len(label), -1)

    weights, speed, scale = (np.zeros((FEATURES, NONE + 1)) for _ in range(3))
    truth = np.eye(NONE + 1)[label]
    for step in range(1, STEPS + 1):  # logistic regression by adaptive steps
        scores = weights[features].sum(axis=1)
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        rest = chance / chance.sum(axis=1, keepdims=True) - truth
        slope = np.stack([np.bincount(features.ravel(), np.repeat(r, features.shape[1]), FEATURES) for r in rest.T], axis=1)
        slope = slope / len(label) + 3e-4 * weights
        speed, scale = 0.9 * speed + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        weights -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)

    # How much more often two labels are linked than any two mentions would have them.
    seen = sum(np.array(v, float) for v in rows.column("pairs").to_pylist()).reshape(2, NONE + 1, NONE + 1)
    share = truth.mean(axis=0)
    chance = np.outer(share, share) * seen.sum(axis=(1, 2))[:, None, None]
    pairs = np.log(((seen + seen.swapaxes(1, 2)) / 2 + 1) / (chance + 1))
    return Field(weights, pairs)


def beliefs(field: Field, features: np.ndarray, fixed: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The chance of each label at each node, by loopy message passing over all edges at once."""
    own = field.nodes[features].sum(axis=1)
    own[fixed != NONE] = -50
    own[fixed != NONE, fixed[fixed != NONE]] = 50
    tail, head = np.concatenate([edges[:, :2], edges[:, 1::-1]]).T
    pairs = np.concatenate([field.pairs[edges[:, 2]]] * 2)  # they are symmetric
    messages, back = np.zeros((len(tail), NONE + 1)), np.roll(np.arange(len(tail)), len(edges))
    for _ in range(ROUNDS + 1):
        total = own.copy()
        np.add.at(total, head, messages)
        inner = (total[tail] - messages[back])[:, :, None] + pairs
        peak = inner.max(axis=1)
        new = peak + np.log(np.exp(inner - peak[:, None]).sum(axis=1))
        messages = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
    chance = np.exp(total - total.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def added_spans(field: Field | None, documents: list[tuple[str, list[tuple[int, int, int]]]]) -> list[list[tuple[int, int, int]]]:
    """What the field adds to the pattern spans of each document."""
    nodes, features, fixed, edges = [], [], [], []
    for number, (text, spans) in enumerate(documents if field else ()):
        found, first = mentions(text), len(nodes)
        nodes += [(number, m) for m in found]
        features += [m.features for m in found]
        fixed += labels(found, spans)
        edges += [(i + first, j + first, kind) for i, j, kind in links(found)]
    out = [[] for _ in documents]
    if nodes:
        chance = beliefs(field, np.array(features), np.array(fixed), np.array(edges, np.int64).reshape(-1, 3))
        for at in np.flatnonzero((np.array(fixed) == NONE) & (chance[:, :NONE].max(axis=1) >= SURE)).tolist():
            number, mention = nodes[at]
            out[number].append((int(chance[at, :NONE].argmax()), mention.start, mention.end))
    return out


def spell(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_private_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text, as spans of characters with an exclusive end.

    Returns ``doc_id``; the numbers of ``n_email, n_ip, n_card, n_phone`` that the patterns
    find; ``base_sha256``, a digest of their spans; and ``spans``, those and what the field
    adds, as ``kind:start:end`` by kind and start, joined by commas. Added spans touch none of
    the patterns' spans.

    Null and empty texts have none. Repeated rows get equal results, null ids stay, and an
    empty table gives an empty result. Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    field = fit(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches):
            rows = [text if text and ANY.search(text) else "" for text in batch.column("text").to_pylist()]
            base = [base_spans(text) if text else [] for text in rows]
            added = added_spans(field, list(zip(rows, base)))
            counts = [[sum(kind == k for kind, _, _ in own) for own in base] for k in range(NONE)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts),
                pa.array([hashlib.sha256(spell(own).encode()).hexdigest() for own in base]),
                pa.array([spell(sorted(own + more)) for own, more in zip(base, added)]),
            ], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.mapInArrow(run, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
