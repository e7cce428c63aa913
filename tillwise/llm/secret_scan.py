"""Secret scans: three fixed patterns, and a conditional random field for the rest.

The patterns find secrets by their form or by an assignment to a telling name. The field
finds others by context. It tags words as the begin, inside or outside of a secret, from
the word's shape, the words and signs around it, and the kind of file, and a Viterbi
search takes the best sequence of tags for the whole text.

Words of plain shape far from any telling word are outside by definition. The field judges
the words that follow a telling name like "password" or "bearer", whatever their shape, and
longer words with digits, mixed case or signs inside. A word that is certainly outside cuts
the chain, so the search runs over the short stretches in between and its result is still
the best for the whole text.

The field is trained in a few seconds on generated texts with invented secrets.
"""

from __future__ import annotations

import math
import random
import re
import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.common import text_of

KINDS = ("assign", "access", "hex", "learned")
NAMES = ("password", "passwd", "secret", "token", "api")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# Words that are judged: those after a telling name on its line, and longer ones of odd shape.
MIN_CHARS = 8
WORDS_AFTER = 8
TELLING = re.compile(
    r"(?<![a-z])(?:pass(?:word|phrase|wd|code)?|pwd|secret|token|(?:api_?)?key|auth|bearer|credentials?|login)(?![a-z])", re.IGNORECASE | re.ASCII
)
ODD = re.compile(r"[0-9]|[a-z][A-Z]|[!@#$%^&*~?][A-Za-z]")
WORD = re.compile(r"\S+")
# The password in an address such as scheme://user:password@host.
LOGIN = re.compile(r"://[^\s/:@]*:([^\s/@]+)@")
# Names, paths and calls in code: plain words joined by signs, perhaps with brackets and what they hold.
CODE = re.compile(r"""[$@&*!-]*[{(]?[A-Za-z_]+[0-9]?(?:(?:[./-]|->|::)[A-Za-z_]+[0-9]?)*(?:[(\[{<].*)?[)}\]]*""")
CONSONANTS = re.compile(r"[b-df-hj-np-tv-xz]+", re.IGNORECASE)
# A short prefix that names the issuer, then a long random part.
ISSUED = re.compile(r"[A-Za-z]{2,6}[_-](?:[A-Za-z]{2,6}[_-])?[A-Za-z0-9_-]{16,}")
# What stands around a value within its word: a name with its sign, quotes, brackets, stops.
NAMED = re.compile(r"""["']?[A-Za-z_.-]+["']?(?::=|[:=])(?!=*\Z)""")
OPENING, CLOSING = "\"'`([{<", "\"'`)]}>,;.:"
BEFORE = re.compile(r"([A-Za-z]+)?[^A-Za-z]*\Z")
OUT, BEGIN, IN = 0, 1, 2
BARRED = -1e9

Span = tuple[int, int]


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of the fixed patterns, leftmost and non-overlapping per kind."""
    lower = text.lower()
    found = []
    if any(n in lower for n in NAMES):
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 8]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def value_in(text: str, start: int, end: int) -> Span:
    """The word without a name assigned to it, quotes, brackets and stops; of an address, its password."""
    if login := LOGIN.search(text, start, end):
        return login.span(1)
    if named := NAMED.match(text, start, end):
        start = named.end()
    word = text[start:end].lstrip(OPENING)
    start = end - len(word)
    return start, start + len(word.rstrip(CLOSING))


def candidate_runs(text: str) -> list[list[Span]]:
    """Words that may be secret, grouped where only one white space lies between them."""
    words: dict[int, int] = {}

    def word_start(at: int, least: int) -> int:
        while at > least and not text[at - 1].isspace():
            at -= 1
        return at

    done = stop = 0
    for m in TELLING.finditer(text):
        if m.start() < done:
            continue
        if stop < m.end():
            stop = text.find("\n", m.end())
            stop = stop if stop >= 0 else len(text)
        start = word_start(m.start(), done)
        for i, w in enumerate(WORD.finditer(text, start, stop)):
            if i or NAMED.match(text, w.start(), w.end()):
                words[w.start()] = w.end()
            if not i:
                done = w.end()
            if i == WORDS_AFTER:
                break
    at = 0
    for m in LOGIN.finditer(text):
        if m.start() >= at:
            start, at = word_start(m.start(), at), WORD.match(text, m.start()).end()
            words[start] = at
    at = 0
    while m := ODD.search(text, at):
        start, at = word_start(m.start(), at), WORD.match(text, m.start()).end()
        if at - start >= MIN_CHARS:
            words[start] = at
    runs: list[list[Span]] = []
    last = -2
    for start, end in sorted(words.items()):
        span = value_in(text, start, end)
        if span[0] >= span[1]:
            continue
        if start - last == 1:
            runs[-1].append(span)
        else:
            runs.append([span])
        last = end
    return runs


def file_kind(text: str) -> str:
    """Whether the text looks like key material, settings or prose."""
    if "PRIVATE KEY" in text:
        return "keys"
    lines = text.count("\n") + 1
    return "settings" if text.count("=") + text.count(": ") >= lines / 2 else "prose"


def features(text: str, span: Span, kind: str) -> list[str]:
    """Binary features of one candidate word: its shape, its neighbours and its file."""
    start, end = span
    word = text[start:end]
    digits = sum(c.isdigit() for c in word)
    upper, lower = any(c.isupper() for c in word), any(c.islower() for c in word)
    counts = [word.count(c) / len(word) for c in set(word)]
    before = text[max(0, start - 160) : start]
    line = before[before.rfind("\n") + 1 :]
    told = next(reversed(list(TELLING.finditer(line))), None)
    since = line[told.end() :] if told else ""
    sign = "sign" if re.match(r"""["']?\s*[:=]""", since) else "none"
    quotes = max(since.count('"'), since.count("'"))
    quoted = "open" if quotes % 2 else "closed" if quotes > 1 else ""
    near = BEFORE.search(before)
    signs = before[near.end(1) if near.group(1) else near.start() :].strip()
    mixed = "digits" if digits == len(word) else "hex" if not set(word.lower()) - set("0123456789abcdef-") else "mixed"
    return [
        "bias",
        f"length {min(6, len(word) // 8)}",
        f"form {mixed} {upper}{lower}",
        f"digits {min(3, 4 * digits // len(word))}",
        f"entropy {round(-sum(p * math.log2(p) for p in counts))}",
        f"word before {(near.group(1) or '').lower()[-12:]}",
        f"signs before {signs[-2:]}",
        f"sign after {text[end : end + 1].strip()}",
        f"signs {min(3, sum(c in '!@#$%^&*~?' for c in word))} {mixed}",
        f"told {bool(told)} {sign} {quoted} {min(3, len(since.split()))}",
        f"told {bool(told)} {quoted or sign} {digits > 0} {upper and lower}",
        f"plain {word[1:].islower() and word.isalpha()} {bool(told)} {sign} {quoted}",
        f"code {bool(CODE.fullmatch(word))} {any(c in word for c in '([{<')} {digits > 0}",
        f"consonants {min(6, max(map(len, CONSONANTS.findall(word)), default=0))} {mixed}",
        f"issued {bool(ISSUED.fullmatch(word)) and digits > 1}",
        f"login {text[end : end + 1] == '@' and before[-1:] == ':'}",
        f"file {kind}",
    ]


# Plain words for the generated texts.
COMMON = """
about address after all and answer any are ask back basic because before box build call can check city client code cold
company config count day default different door down each end every example field file find first for form from garden get
give good group hand have header help here home house how input into item just keep kind know last letter light line list
local long look made mail make many message method name need new next not number of old on open order other our out page
part path people place plan point public read request result return right river same see send server session set should
show simple slow some start state step still store string table take text that the their then there they thing this time to
tree try turn type under until update use user value very wait walk want water way week when where which while window with
without word work world write year yellow young your
""".split()


class SecretField:
    """A linear-chain conditional random field over the tags OUT, BEGIN and IN."""

    def __init__(self):
        self.names: dict[str, int] = {}
        self.emit = np.zeros((0, 3))
        self.move = np.zeros((3, 3))
        self.move[OUT, IN] = BARRED

    def scores(self, run: list[list[str]]) -> np.ndarray:
        return np.array([self.emit[[self.names[f] for f in word if f in self.names]].sum(axis=0) for word in run])

    def tag(self, run: list[list[str]]) -> list[int]:
        """The best tags of a stretch that starts after an outside word (Viterbi)."""
        emit = self.scores(run)
        best, back = self.move[OUT] + emit[0], []
        for e in emit[1:]:
            step = best[:, None] + self.move
            back.append(step.argmax(axis=0))
            best = step.max(axis=0) + e
        tags = [int(best.argmax())]
        for b in reversed(back):
            tags.append(int(b[tags[-1]]))
        return tags[::-1]

    def fit(self, runs: list[list[list[str]]], tags: list[list[int]], epochs: int = 12, rate: float = 0.3) -> SecretField:
        """Maximise the likelihood of the tags by stochastic gradient steps."""
        for f in sorted({f for run in runs for word in run for f in word}):
            self.names[f] = len(self.names)
        self.emit = np.zeros((len(self.names), 3))
        order = random.Random(1)
        for epoch in range(epochs):
            step = rate / (1 + epoch)
            for i in order.sample(range(len(runs)), len(runs)):
                emit, truth = self.scores(runs[i]), tags[i]
                ahead = [self.move[OUT] + emit[0]]
                for e in emit[1:]:
                    ahead.append(np.logaddexp.reduce(ahead[-1][:, None] + self.move, axis=0) + e)
                behind = [np.zeros(3)]
                for e in emit[:0:-1]:
                    behind.insert(0, np.logaddexp.reduce(self.move + e + behind[0], axis=1))
                total = np.logaddexp.reduce(ahead[-1])
                push = np.zeros((3, 3))
                for t, word in enumerate(runs[i]):
                    change = -np.exp(ahead[t] + behind[t] - total)
                    change[truth[t]] += 1
                    self.emit[[self.names[f] for f in word]] += step * change
                    if t:
                        push -= np.exp(ahead[t - 1][:, None] + self.move + emit[t] + behind[t] - total)
                        push[truth[t - 1], truth[t]] += 1
                self.move += step * push
                self.move[OUT, IN] = BARRED
        return self


def training_texts(n: int = 400, seed: int = 9) -> list[tuple[str, list[Span]]]:
    """Generated settings, prose and key material with invented secrets and harmless numbers.

    Settings hold more secrets than prose, and key material consists of little else.
    """
    rng = random.Random(seed)
    letters = string.ascii_letters + string.digits

    def value() -> str:
        kind = rng.random()
        if kind < 0.3:
            return "".join(rng.choices("0123456789abcdef", k=rng.choice((32, 40, 64))))
        if kind < 0.5:
            return "".join(rng.choices(string.ascii_letters, k=rng.randint(10, 24)))
        if kind < 0.65:
            word = "".join(rng.choices(letters, k=rng.randint(3, 7))) + rng.choice("!@#$%^&*~?") + "".join(rng.choices(letters, k=rng.randint(3, 7)))
            return word + rng.choice(("", "!", "?", "#"))
        return "".join(rng.choices(letters + "+/_-" * (kind < 0.8), k=rng.randint(12, 44)))

    def words(k: int, join: str = " ") -> str:
        return join.join(rng.choices(COMMON, k=k))

    def number(k: int) -> str:
        return "".join(rng.choices(string.digits, k=k))

    named = ("password", "secret", "token", "key", "auth", "bearer", "credential", "credentials", "passphrase", "pass")
    assigned, told = (' = "', "=", ": ", ": '", " := "), (" is ", " ", ' "', ' = "', ": ")

    def code() -> str:
        """Code and settings that speak of secrets without holding one."""
        name, ident, env = rng.choice(named), words(rng.randint(1, 3), rng.choice("_.")), words(2, "_").upper()
        camel = words(1) + words(2).title().replace(" ", "")
        return rng.choice((
            f'{name} = {ident}["{env}"]', f'{name}: ${{{env}}}', f'{name} = {ident}("{env}")', f"{name} = {ident}", f"{name} = self.{ident}",
            f"{ident}.next_{name}({words(1)})", f"{name}: {words(1)}", f"{name}: {words(rng.randint(2, 6))}", f"def get_{name}(self, {ident}):",
            f"if {name} == {ident}:", f"if {name} is None: return {ident}", f"{name} = {camel}({words(1)})", f"{name} = {camel}", f"{ident}({name}={camel})",
            f'"{name}": {{"type": "{words(1)}"}}', f"for {name}, {words(1)} in {ident}.items():", f"{name}s = [{words(1)}.{name} for {words(1)} in {ident}]",
            f"{name} := {ident}.{camel}()", f"{name} = {ident}[{number(1)}]", f"const {name} = process.env.{env};", f"{name}: {rng.choice(('true', 'false', 'null', 'none'))}",
            f"{name}_length = {number(2)}", f"{name} = <your-{words(1)}-here>", f"postgres://{words(1)}.{words(1)}/{words(1)}", f"https://{words(1)}.com:{number(4)}/{ident}",
        ))

    def bare() -> tuple[str, str, str]:
        """Secrets that their own form or address gives away, with what stands around them."""
        if rng.random() < 0.5:
            prefix = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 5))) + rng.choice("_-")
            return "", prefix + "".join(rng.choices(letters, k=rng.randint(20, 40))), ""
        secret = rng.choice((value(), words(1) + number(rng.randint(1, 4)), words(2, "-"), words(1)))
        return f"{rng.choice(('postgres', 'mysql', 'https', 'redis', 'amqp'))}://{words(1)}:", secret, f"@{words(2, '.')}:{number(4)}/{words(1)}"

    def line(kind: str) -> tuple[str, list[Span]]:
        settings = kind == "settings"
        joins = assigned if settings else told
        text, spans = "" if settings else words(rng.randint(0, 6)).capitalize() + " ", []
        drawn = rng.random()
        if drawn < (0.08 if settings else 0.05):
            # A phrase of plain words is only told by a sign and quotes.
            phrase, quote = words(rng.randint(3, 6)), rng.choice("\"'")
            text += rng.choice(("passphrase", "password", "secret", "pass")) + rng.choice((" = ", ": ", "=")) + quote
            return text + phrase + quote + " " + words(rng.randint(0, 4)), [(len(text), len(text) + len(phrase))]
        if drawn < 0.15:
            return text + rng.choice(named) + " " + words(rng.randint(2, 9)) + rng.choice((".", "", ",")), []
        if drawn < (0.4 if settings else 0.2):
            return text + code(), []
        if drawn < (0.48 if settings else 0.26):
            before, secret, after = bare()
            text += rng.choice(("", words(1) + " ", words(1).upper() + "_URL=", f'{words(1)} = "')) + before
            return text + secret + after + rng.choice(("", " " + words(2))), [(len(text), len(text) + len(secret))]
        if drawn < (0.75 if settings else 0.5):
            text += rng.choice(named) + (join := rng.choice(joins))
            for _ in range(rng.choice((1, 1, 1, 2))):
                part = value()
                spans.append((len(text), len(text) + len(part)))
                text += part + " "
            text = text[:-1] + (join[-1] if join[-1] in "\"'" else rng.choice(("", "", ";", ".")))
        else:
            harmless = (
                number(16), number(10), f"555-{number(4)}-{number(3)}", f"20{number(2)}-0{number(1)}-1{number(1)}",
                f"{words(1)}{number(4)}{words(1)}", f"id-{number(8)}", f"{words(1)}/{number(5)}/{words(1)}",
                f"{words(1)}_{number(3)}_{words(1)}", f"0x{number(8)}", f"{words(1).upper()}-{number(6)}",
                f"{number(2)}.{number(2)}.{number(2)}.{number(3)}", f"{words(1)}@{words(1)}.com", f"https://{words(1)}.org/{words(1)}?{words(1)}={number(2)}",
                words(2).title().replace(" ", ""), words(1) + words(2).title().replace(" ", ""), f"{words(1)}&{words(1)}", f"{words(1)}?{words(1).title()}",
            )
            text += rng.choice((words(1), "order", "id", "see", "version", "number", "call")) + rng.choice(joins)
            text += rng.choice(harmless)
        if not settings:
            text += " " + words(rng.randint(0, 4)) + rng.choice((".", ",", "")) + " " + words(rng.randint(0, 5)).capitalize()
        return text, spans

    def key_block() -> list[tuple[str, list[Span]]]:
        sizes = [64] * rng.randint(2, 6) + [rng.randint(12, 63)]
        body = ["".join(rng.choices(letters + "+/", k=k)) for k in sizes]
        return [("-----BEGIN PRIVATE KEY-----", []), *((b, [(0, len(b))]) for b in body), ("-----END PRIVATE KEY-----", [])]

    out = []
    for _ in range(n):
        kind = rng.choices(("settings", "prose", "keys"), (4, 5, 1))[0]
        lines = [line("prose" if kind == "keys" else kind) for _ in range(rng.randint(1, 2) if kind == "keys" else rng.randint(3, 9))]
        text, spans = "", []
        for part, places in lines + (key_block() if kind == "keys" else []):
            spans += [(len(text) + a, len(text) + b) for a, b in places]
            text += part + "\n"
        out.append((text, spans))
    return out


def train_field() -> SecretField:
    runs, tags = [], []
    for text, spans in training_texts():
        kind = file_kind(text)
        for run in candidate_runs(text):
            truth: list[int] = []
            for c in run:
                secret = any(a <= c[0] < b for a, b in spans)
                truth.append(OUT if not secret else IN if truth and truth[-1] != OUT else BEGIN)
            runs.append([features(text, c, kind) for c in run])
            tags.append(truth)
    return SecretField().fit(runs, tags)


def learned_spans(text: str, field: SecretField) -> list[Span]:
    """Secrets by the field's best tags; words tagged IN extend the secret before them."""
    runs = candidate_runs(text)
    kind = file_kind(text) if runs else ""
    spans: list[Span] = []
    for run in runs:
        for span, tag in zip(run, field.tag([features(text, s, kind) for s in run])):
            if tag == BEGIN:
                spans.append(span)
            elif tag == IN:
                spans[-1] = (spans[-1][0], span[1])
    return spans


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets`` for every row: an array of ``kind, start, end``, by start and kind.

    Positions count code points, and ``end`` is exclusive. The kinds are ``assign``,
    ``access`` and ``hex`` for the fixed patterns, and ``learned`` for what the field adds
    outside of them. Null and empty texts have none; repeated rows are scanned one by one.
    """
    field = train_field()

    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def scan(texts: pd.Series) -> pd.Series:
        def secrets(text: str) -> list[tuple]:
            fixed = pattern_spans(text)
            more = [(a, b, 3) for a, b in learned_spans(text, field) if not any(s < b and a < e for s, e, _ in fixed)]
            return [(KINDS[k], a, b) for a, b, k in sorted(fixed + more, key=lambda s: (s[0], s[2]))]

        return pd.Series([secrets(t) for t in texts], dtype=object)

    return docs.select("doc_id", scan.asNondeterministic()(text_of()).alias("secrets"))
