"""Compile chat templates and render conversations with loss spans.

The template language is a small, sandboxed subset of the usual one:

    {% for m in messages %} ... {% endfor %}     loop.first, loop.last, loop.index0
    {% if test %} ... {% elif test %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}     text that the model learns to write
    {{ expression }}   {# comment #}             "-" inside a delimiter strips white space

Expressions have literals, names, items (``m.role``, ``m["role"]``), ``and or
not in == != < > + %``, ``a if b else c`` and filters (``x | trim``), and
nothing that could reach Python objects.  A template becomes a syntax tree,
constants are folded, and each node becomes a closure.  Closures yield pieces,
so a conversation of any length is rendered in bounded memory.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame

#: Strings with a meaning to this or other chat formats; ``escape`` breaks them up inside texts.
CONTROLS = ("<|turn|>", "<|text|>", "<|end|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
TURN, TEXT, END = CONTROLS[:3]
#: Marks each turn; the texts of the assistant are what the model learns.
TURNS_TEMPLATE = (
    "{% for m in messages %}" + TURN + "{{ m.role | escape }}" + TEXT
    + "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}{% else %}{{ m.text | escape }}{% endif %}"
    + END + "{% endfor %}"
)
#: A longer conversation is returned in several parts of about so many characters.
PART_CHARS = 1 << 20

_STARTS = re.compile(f"(?=(?:{'|'.join(map(re.escape, CONTROLS))}))(.)", re.S)


def escape(text: str) -> str:
    """Double backslashes, and put one after the first character of each control string."""
    return _STARTS.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "trim": str.strip, "upper": str.upper, "lower": str.lower, "string": str}
_OPERATORS = {
    ast.Eq: operator.eq, ast.NotEq: operator.ne, ast.Lt: operator.lt, ast.Gt: operator.gt, ast.In: lambda a, b: a in b,
    ast.NotIn: lambda a, b: a not in b, ast.Add: operator.add, ast.Mod: lambda a, b: a % b if isinstance(a, int) else _refuse("% on text"),
}
_CONSTANTS = {"true": True, "false": False, "none": None}

Env = dict[str, object]
Expression = Callable[[Env], object]
Pieces = Iterator[tuple[str, bool]]


class TemplateError(ValueError):
    """The template uses something outside of the language."""


def _refuse(what: str):
    raise TemplateError(f"not allowed in a template: {what}")


@dataclass(frozen=True)
class Constant:
    """An expression whose value is known when the template is compiled."""

    value: object

    def __call__(self, env: Env) -> object:
        return self.value


def _folded(function: Callable, *parts: Expression) -> Expression:
    """``function`` over the values of ``parts``, computed now if all are constant."""
    if all(isinstance(p, Constant) for p in parts):
        return Constant(function(*(p.value for p in parts)))
    return lambda env: function(*(p(env) for p in parts))


def _item(value: object, key: object) -> object:
    return value.get(key) if isinstance(value, dict) else _refuse("an item of something that has none")


def _expression(node: ast.AST) -> Expression:
    match node:
        case ast.Constant(value=str() | int() | None as value):
            return Constant(value)
        case ast.Name(id=name):
            return Constant(_CONSTANTS[name]) if name in _CONSTANTS else lambda env: env.get(name)
        case ast.Attribute(value=value, attr=name):
            return _folded(_item, _expression(value), Constant(name))
        case ast.Subscript(value=value, slice=key):
            return _folded(_item, _expression(value), _expression(key))
        case ast.BinOp(left=left, op=ast.BitOr(), right=ast.Name(id=name)) if name in FILTERS:
            return _folded(FILTERS[name], _expression(left))
        case ast.BinOp(left=left, op=op, right=right) if type(op) in _OPERATORS:
            return _folded(_OPERATORS[type(op)], _expression(left), _expression(right))
        case ast.Compare(left=left, ops=[op], comparators=[right]) if type(op) in _OPERATORS:
            return _folded(_OPERATORS[type(op)], _expression(left), _expression(right))
        case ast.UnaryOp(op=ast.Not(), operand=operand):
            return _folded(operator.not_, _expression(operand))
        case ast.BoolOp(op=op, values=values):
            parts = [_expression(v) for v in values]
            any_of = isinstance(op, ast.Or)

            def choose(env: Env) -> object:
                for part in parts:
                    if bool(value := part(env)) == any_of:
                        break
                return value

            return Constant(choose({})) if all(isinstance(p, Constant) for p in parts) else choose
        case ast.IfExp(test=test, body=body, orelse=other):
            test, body, other = map(_expression, (test, body, other))
            if isinstance(test, Constant):
                return body if test.value else other
            return lambda env: body(env) if test(env) else other(env)
    return _refuse(type(node).__name__)


@dataclass
class Node:
    """A template element: ``kind`` is text, output, for, if or generation."""

    kind: str
    value: object = None
    body: list[Node] | None = None
    other: list[Node] | None = None
    name: str = ""


_TAG = re.compile(r"(\s*)\{([{%#])-|\{([{%#])")


def _tokens(source: str) -> Iterator[tuple[str, str]]:
    """(kind, content) with kind text, ``{`` for an expression and ``%`` for a statement."""
    at = 0
    while opening := _TAG.search(source, at):
        yield "text", source[at : opening.start()]
        kind = opening[2] or opening[3]
        close = {"{": "}}", "%": "%}", "#": "#}"}[kind]
        end = source.find(close, opening.end())
        if end < 0:
            raise TemplateError(f"no {close} after {source[opening.start() :][:30]!r}")
        content, at = source[opening.end() : end], end + 2
        if content.endswith("-"):
            content, at = content[:-1], at + len(source[at:]) - len(source[at:].lstrip())
        if kind != "#":
            yield kind, content.strip()
    yield "text", source[at:]


def _parsed(text: str) -> Expression:
    try:
        return _expression(ast.parse(text.strip(), mode="eval").body)
    except (SyntaxError, TypeError) as error:
        raise TemplateError(f"bad expression {text!r}: {error}") from error


def parse(source: str) -> list[Node]:
    """The syntax tree of a template with folded constants."""
    tokens = _tokens(source)

    def block(*ends: str) -> tuple[list[Node], str]:
        nodes: list[Node] = []
        for kind, content in tokens:
            word, _, rest = content.partition(" ") if kind == "%" else ("", "", "")
            if word in ends:
                return _merged(nodes), content
            if kind == "text":
                nodes.append(Node("text", content))
            elif kind == "{":
                value = _parsed(content)
                constant = isinstance(value, Constant)
                nodes.append(Node("text", _shown(value.value)) if constant else Node("output", value))
            elif word == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest)):
                nodes.append(Node("for", _parsed(loop[2]), block("endfor")[0], name=loop[1]))
            elif word == "if":
                nodes.extend(branch(rest))
            elif word == "generation":
                nodes.append(Node("generation", body=block("endgeneration")[0]))
            else:
                _refuse(f"{{% {content} %}}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return _merged(nodes), ""

    def branch(test: str) -> list[Node]:
        value = _parsed(test)
        body, end = block("elif", "else", "endif")
        other: list[Node] = []
        if end.startswith("elif"):
            other = branch(end[4:])
        elif end == "else":
            other = block("endif")[0]
        if isinstance(value, Constant):
            return body if value.value else other
        return [Node("if", value, body, other)]

    return block()[0]


def _shown(value: object) -> str:
    return "" if value is None else str(value)


def _merged(nodes: list[Node]) -> list[Node]:
    """Neighbouring texts become one; empty ones go."""
    out: list[Node] = []
    for is_text, run in groupby(nodes, key=lambda n: n.kind == "text"):
        run = list(run)
        text = "".join(n.value for n in run) if is_text else ""
        out += ([Node("text", text)] if text else []) if is_text else run
    return out


def _with_position(items: Iterable) -> Iterator[tuple[object, Env]]:
    """Items with ``loop`` values, looking only one item ahead."""
    iterator, index = iter(items), 0
    for item in iterator:
        break
    else:
        return
    for following in iterator:
        yield item, {"first": index == 0, "last": False, "index0": index}
        item, index = following, index + 1
    yield item, {"first": index == 0, "last": True, "index0": index}


def _closure(nodes: list[Node], learned: bool) -> Callable[[Env], Pieces]:
    def one(node: Node) -> Callable[[Env], Pieces]:
        value = node.value
        if node.kind == "text":
            piece = [(value, learned)]
            return lambda env: piece
        if node.kind == "output":
            return lambda env: [(_shown(value(env)), learned)]
        body = _closure(node.body, learned or node.kind == "generation")
        if node.kind == "generation":
            return body
        if node.kind == "if":
            other = _closure(node.other, learned)
            return lambda env: body(env) if value(env) else other(env)
        return lambda env: (piece for item, loop in _with_position(value(env) or ()) for piece in body(env | {node.name: item, "loop": loop}))

    parts = [one(n) for n in nodes]
    return lambda env: (piece for part in parts for piece in part(env))


def compile_template(source: str) -> Callable[[Iterable[dict]], Pieces]:
    """A function that renders messages to pieces of text, each with whether the model learns it."""
    run = _closure(parse(source), False)
    return lambda messages: run({"messages": messages})


def _parts(pieces: Pieces) -> Iterator[tuple[str, list[dict]]]:
    """Pieces joined to parts of about ``PART_CHARS``, with the learned spans of each part."""
    text, spans, size = [], [], 0
    for piece, learned in pieces:
        if size and size + len(piece) > PART_CHARS:
            yield "".join(text), spans
            text, spans, size = [], [], 0
        if learned and piece:
            spans.append({"start": size, "end": size + len(piece)})
        text.append(piece)
        size += len(piece)
    yield "".join(text), spans


def format_conversations(conversations: DataFrame, template: str = TURNS_TEMPLATE) -> DataFrame:
    """Render each conversation (rows ``conv_id, turn, role, text``) with ``template``.

    Returns ``conv_id, part, formatted, learned``: the text, and the character
    spans that the model learns to write.  Conversations over ``PART_CHARS``
    continue in parts 1, 2 and so on, cut between pieces, never inside a text.

    Turns are ordered by ``turn``, then role and text, nulls first.  Null
    roles and texts are empty.  Rows without ``conv_id`` form one
    conversation.  Repeated rows are repeated turns.  Other columns are ignored.
    """
    compile_template(template)  # report mistakes before the job starts

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = compile_template(template)
        rows = (row for batch in batches for row in zip(batch["conv_id"].astype("Int64"), batch["role"], batch["text"]))
        key = lambda row: None if row[0] is pd.NA else int(row[0])
        held, size = [], 0
        for conv_id, turns in groupby(rows, key=key):
            for part, (text, spans) in enumerate(_parts(run({"role": r or "", "text": t or ""} for _, r, t in turns))):
                held.append((conv_id, part, text, spans))
                size += len(text)
                if size > PART_CHARS:
                    yield _frame(held)
                    held, size = [], 0
        yield _frame(held)

    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.select(*order).repartition("conv_id").sortWithinPartitions(*order)
    return turns.select("conv_id", "role", "text").mapInPandas(
        render, "conv_id long, part int, formatted string, learned array<struct<start: int, end: int>>"
    )


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "part", "formatted", "learned"])
    return frame.astype({"conv_id": "Int64"})


def read_turns(parts: Iterable[str]) -> Iterator[tuple[str, str]]:
    """(role, text) of each turn in parts made with ``TURNS_TEMPLATE``."""
    rest = ""
    for part in parts:
        *turns, rest = (rest + part).split(END)
        for turn in turns:
            role, _, text = turn.removeprefix(TURN).partition(TEXT)
            yield unescape(role), unescape(text)
