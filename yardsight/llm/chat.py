"""Chat formatting with a compiled template.

The template language has text, ``{{ expression }}`` and the blocks ``for``, ``if`` /
``elif`` / ``else`` and ``generation``.  Expressions know names, attributes, strings,
numbers, ``true``, ``false``, ``none``, comparisons, ``and``, ``or``, ``not``, ``+``
and the filters given to the compiler.  Nothing else can be reached from a template.

A template is parsed into a syntax tree, constant parts are computed once, and what is
left becomes Python closures.  Rendering yields pieces of text, each with a mark that
says whether the model is to learn it (``generation``).  Pieces come as the messages
do, so a conversation needn't fit in memory.
"""

from __future__ import annotations

import hashlib
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: ``[INST]`` begins a user's turn, ``[/INST]`` an assistant's, ``[ROLE]`` names any other.
TEMPLATE = (
    "{% for message in messages %}<s>"
    "{% if message.role == 'user' %}[INST]{% elif message.role == 'assistant' %}[/INST]"
    "{% else %}[ROLE]{{ message.role | escape }}[/ROLE]{% endif %}"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}"
    "</s>{% endfor %}")

CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "[ROLE]", "[/ROLE]")
BREAK = "⁠"   # word joiner: invisible, and rare in texts
_CONTROL = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """Breaks up control strings inside a text; ``unescape`` gives the text back."""
    return _CONTROL.sub(lambda m: m[0] + BREAK, text.replace(BREAK, BREAK * 2))


def unescape(text: str) -> str:
    return re.sub(f"{BREAK}({BREAK}?)", r"\1", text)


# --- Template compiler ------------------------------------------------------------------

Piece = tuple[str, bool]
Render = Callable[[dict[str, Any]], Iterator[Piece]]

_PARTS = re.compile(r"(?s)\{\{(.*?)\}\}|\{%(.*?)%\}")
_TOKENS = re.compile(r"\s*(?:(\d+)|('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*)|(==|!=|[+.|()]))")
_CONSTANTS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """The template isn't well formed or asks for something it can't have."""


class _Expression:
    """Parses an expression into nested tuples: ("constant", x), ("name", n) or (function, *operands)."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.filters, self.tokens, at = filters, [], 0
        source = source.rstrip()
        while at < len(source):
            found = _TOKENS.match(source, at)
            if not found:
                raise TemplateError(f"can't read {source[at:]!r}")
            self.tokens.append(found.group().strip())
            at = found.end()
        self.tree = self.either()
        if self.tokens:
            raise TemplateError(f"{self.tokens[0]!r} isn't expected in {source!r}")

    def take(self, *wanted: str) -> str | None:
        return self.tokens.pop(0) if self.tokens and (not wanted or self.tokens[0] in wanted) else None

    def apply(self, function: Callable, *operands: tuple) -> tuple:
        if all(o[0] == "constant" for o in operands):
            return "constant", function(*(o[1] for o in operands))
        return function, *operands

    def either(self) -> tuple:
        left = self.both()
        while self.take("or"):
            left = self.apply(lambda a, b: a or b, left, self.both())
        return left

    def both(self) -> tuple:
        left = self.negated()
        while self.take("and"):
            left = self.apply(lambda a, b: a and b, left, self.negated())
        return left

    def negated(self) -> tuple:
        return self.apply(operator.not_, self.negated()) if self.take("not") else self.compared()

    def compared(self) -> tuple:
        left = self.added()
        while sign := self.take("==", "!="):
            left = self.apply(operator.eq if sign == "==" else operator.ne, left, self.added())
        return left

    def added(self) -> tuple:
        left = self.filtered()
        while self.take("+"):
            left = self.apply(operator.add, left, self.filtered())
        return left

    def filtered(self) -> tuple:
        value = self.single()
        while self.take("|"):
            name = self.take()
            if name not in self.filters:
                raise TemplateError(f"no filter {name!r}")
            value = self.apply(self.filters[name], value)
        return value

    def single(self) -> tuple:
        token = self.take()
        if token == "(":
            value = self.either()
            if not self.take(")"):
                raise TemplateError("a bracket isn't closed")
        elif token is None or not re.match(r"[\w'\"]", token):
            raise TemplateError(f"a value is missing before {token!r}")
        elif token.isdigit():
            value = "constant", int(token)
        elif token[0] in "'\"":
            value = "constant", token[1:-1]
        else:
            value = ("constant", _CONSTANTS[token]) if token in _CONSTANTS else ("name", token)
        while self.take("."):
            field = self.take() or ""
            if not field.isidentifier():
                raise TemplateError(f"{field!r} isn't a field")
            # Fields are keys of plain dictionaries, never attributes of Python objects.
            value = self.apply(lambda item, key=field: item[key], value)
        return value


def _closure(tree: tuple) -> Callable[[dict[str, Any]], Any]:
    kind, *operands = tree
    if kind == "constant":
        return lambda scope, value=operands[0]: value
    if kind == "name":
        return operator.itemgetter(operands[0])
    parts = [_closure(o) for o in operands]
    if len(parts) == 1:
        only, = parts
        return lambda scope: kind(only(scope))
    first, second = parts
    return lambda scope: kind(first(scope), second(scope))


class _Template:
    """Parses a template into nodes: text, output, for, if and generation."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.filters, at, self.parts = filters, 0, []
        for found in _PARTS.finditer(source):
            self.parts += [("text", source[at:found.start()]), ("output", found[1]) if found[1] is not None
                           else ("block", found[2].strip())]
            at = found.end()
        self.parts.append(("text", source[at:]))
        self.nodes, end = self.until()
        if end:
            raise TemplateError(f"{end!r} isn't expected")

    def expression(self, source: str) -> tuple:
        return _Expression(source, self.filters).tree

    def until(self, *ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while self.parts:
            kind, source = self.parts.pop(0)
            if kind == "block":
                word = source.partition(" ")[0]
                if word in ends or word.startswith("end") or word in ("else", "elif"):
                    if word not in ends:
                        raise TemplateError(f"{source!r} isn't expected")
                    return nodes, source
                nodes += self.block(word, source)
                continue
            tree = ("constant", source) if kind == "text" else self.expression(source)
            if tree[0] != "constant":
                nodes.append(("output", tree))
            elif nodes and nodes[-1][0] == "text":
                nodes[-1] = "text", nodes[-1][1] + str(tree[1])
            elif tree[1] != "":
                nodes.append(("text", str(tree[1])))
        if ends:
            raise TemplateError(f"{ends[-1]!r} is missing")
        return nodes, ""

    def block(self, word: str, source: str) -> list[tuple]:
        if word == "for" and (found := re.fullmatch(r"for\s+(\w+)\s+in\s+(.+)", source)):
            return [("for", found[1], self.expression(found[2]), self.until("endfor")[0])]
        if word == "generation":
            return [("generation", self.until("endgeneration")[0])]
        if word != "if":
            raise TemplateError(f"no block {source!r}")
        condition = self.expression(source[2:])
        body, end = self.until("elif", "else", "endif")
        if end.startswith("elif"):
            other = self.block("if", end[2:])
        else:
            other = self.until("endif")[0] if end == "else" else []
        if condition[0] == "constant":
            return body if condition[1] else other
        return [("if", condition, body, other)]


def _render(nodes: list[tuple], learnt: bool = False) -> Render:
    steps = [_step(node, learnt) for node in nodes]
    return lambda scope: chain.from_iterable(step(scope) for step in steps)


def _step(node: tuple, learnt: bool) -> Render:
    kind = node[0]
    if kind == "text":
        piece = [(node[1], learnt)]
        return lambda scope: piece
    if kind == "output":
        value = _closure(node[1])
        return lambda scope: [(str(value(scope)), learnt)]
    if kind == "generation":
        return _render(node[1], True)
    if kind == "if":
        condition, body, other = _closure(node[1]), _render(node[2], learnt), _render(node[3], learnt)
        return lambda scope: body(scope) if condition(scope) else other(scope)
    _, name, items, body = node
    items, body = _closure(items), _render(body, learnt)
    return lambda scope: chain.from_iterable(body(scope | {name: item}) for item in items(scope))


def compile_template(source: str, filters: dict[str, Callable] | None = None) -> Render:
    """A function from the names a template may use to pieces (text, learnt)."""
    return _render(_Template(source, filters or {"escape": escape}).nodes)


# --- Conversations ----------------------------------------------------------------------

FORMATTED = "conv_id long, part long, text string, learnt boolean"


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


def _joined(pieces: Iterable[Piece], most: int = 100) -> Iterator[Piece]:
    """Joins up to ``most`` neighbouring pieces with the same mark."""
    for learnt, run in groupby(pieces, operator.itemgetter(1)):
        while held := [text for text, _ in islice(run, most)]:
            yield "".join(held), learnt


def _batched(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Formatted conversations as parts: conv_id, part (from 0), text and learnt.

    The parts of a conversation, put together in order, are its training text, and the
    loss applies to those that are ``learnt``.  ``turns`` has conv_id, turn, role and
    text; a null role or text counts as empty.  Turns that repeat are kept, in the order
    of role and text; null turns come first.  Rows without a conv_id form a conversation.
    No rows give no rows.

    The parts of a conversation lie in one partition, in order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template)

        def parts() -> Iterator[tuple]:
            for conv_id, rows in groupby(_records(batches), operator.itemgetter(0)):
                messages = ({"role": role or "", "text": text or ""} for _, role, text in rows)
                for part, (text, learnt) in enumerate(_joined(render({"messages": messages}))):
                    yield conv_id, part, text, learnt

        yield from _batched(parts(), pa.schema([("conv_id", pa.int64()), ("part", pa.int64()),
                                                ("text", pa.string()), ("learnt", pa.bool_())]))

    order = [F.col(c).cast(t).alias(c) for c, t in
             (("conv_id", "long"), ("turn", "long"), ("role", "string"), ("text", "string"))]
    return (turns.select(*order).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(run, FORMATTED))


READ = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long")
_TURN = re.compile(r"(?s)<s>(?:(\[INST\])|(\[/INST\])|\[ROLE\](.*?)\[/ROLE\])(.*?)</s>")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back and sums each up in one row.

    n_turns; turns_sha256 of role, newline, text, newline of every turn; loss_chars and
    loss_sha256 of all learnt text, unescaped; formatted_chars.  Only ``text`` and
    ``learnt`` of the parts are used, which must come as ``format_conversations`` returns
    them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summaries() -> Iterator[tuple]:
            for conv_id, parts in groupby(_records(batches), operator.itemgetter(0)):
                turns, loss = hashlib.sha256(), hashlib.sha256()
                count = loss_chars = chars = 0
                open_text: list[str] = []
                for _, _, text, learnt in parts:
                    chars += len(text)
                    if learnt:
                        plain = unescape(text)
                        loss_chars += len(plain)
                        loss.update(plain.encode("utf-8", "surrogatepass"))
                    open_text.append(text)
                    if learnt or "</s>" not in text:
                        continue
                    whole, end = "".join(open_text), 0
                    for turn in _TURN.finditer(whole):
                        role = "user" if turn[1] else "assistant" if turn[2] else unescape(turn[3])
                        turns.update(f"{role}\n{unescape(turn[4])}\n".encode("utf-8", "surrogatepass"))
                        count, end = count + 1, turn.end()
                    open_text = [whole[end:]]
                yield conv_id, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        yield from _batched(summaries(), pa.schema([
            ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.mapInArrow(run, READ)
