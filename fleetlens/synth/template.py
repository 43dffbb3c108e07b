"""Templates: JSON documents whose leaves say how to generate each value.

A template is compiled once, on the Spark driver, into one nested Column
expression; executors then evaluate it for every row. A leaf is

* a literal (numbers, booleans, null, or text that names no function),
* a function call such as ``integer(1, 6)``, ``alpha(5)``, ``now('-5_m')``,
* a reference to an earlier value: ``this.path`` from the root or
  ``cur.name`` from the enclosing object.

An array may start with ``repeat(n)`` (the other items repeated ``n`` times
with fresh draws, 0 to 10 times without ``n``) or ``random()`` (a one-item
array holding one of the other items). Items that are objects with different
fields share one type, in which the fields an item lacks are null.

Named series (counters and random increments) advance at every use, wherever it
stands. A row's values are its start, which the caller sums up over earlier rows,
plus what earlier uses in the row have added; where arrays vary in length or
choice, that is an expression too. A template that cannot be compiled
fails before any job starts; with ``on_error="omit"`` the failing fields are
left out instead.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.synth.draws import draw, pick, unit

# Replaceable name lists for firstName() and lastName().
FIRST_NAMES = ["Ava", "Ben", "Chloe", "Diego", "Emma", "Farid"]
LAST_NAMES = ["Garcia", "Hansen", "Ito", "Jones", "Kowalski", "Lopez"]

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ALPHANUMERIC = LETTERS + "0123456789"

INT_MAX = 2**31 - 1
LONG_MAX = 2**63 - 1
DOUBLE_MAX = 1.7976931348623157e308

# Text format of date bounds, and of dates merged into text.
BOUND_FORMAT = "%Y/%m/%dT%H:%M:%S"
DATE_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"

_CALL = re.compile(r"^\s*([A-Za-z_][A-Za-z0-9_]*)\((.*)\)\s*$", re.S)
_OFFSET = re.compile(r"^(-?)(\d+)_([A-Za-z]+)$")
_OFFSET_UNITS_MICROS = {"y": 365 * 86400 * 10**6, "d": 86400 * 10**6, "h": 3600 * 10**6, "m": 60 * 10**6}


class TemplateError(ValueError):
    """A template that cannot be compiled."""


@dataclass
class Arg:
    """One parsed function argument: its raw text, its value and whether it
    was quoted or is a reference."""

    raw: str
    value: object
    quoted: bool = False
    ref: str | None = None


def split_args(text: str) -> list[str]:
    """Split an argument list at commas outside quotes."""
    out, cur, quote = [], [], None
    for ch in text:
        if quote:
            cur.append(ch)
            if ch == quote:
                quote = None
        elif ch in "'\"":
            quote = ch
            cur.append(ch)
        elif ch == ",":
            out.append("".join(cur).strip())
            cur = []
        else:
            cur.append(ch)
    tail = "".join(cur).strip()
    if tail or out:
        out.append(tail)
    return out


def parse_arg(raw: str) -> Arg:
    """Type an argument: quoted is text, ``true``/``false`` boolean, with a dot
    double, digits long, ``this.``/``cur.`` a reference, anything else text."""
    if len(raw) >= 2 and raw[0] == raw[-1] and raw[0] in "'\"":
        return Arg(raw, raw[1:-1], quoted=True)
    if raw.startswith("this.") or raw.startswith("cur."):
        return Arg(raw, None, ref=raw)
    if raw in ("true", "false"):
        return Arg(raw, raw == "true")
    try:
        return Arg(raw, float(raw) if "." in raw else int(raw))
    except ValueError:
        return Arg(raw, raw)


def parse_bound(text: str) -> int:
    """Epoch seconds of a ``yyyy/MM/dd'T'HH:mm:ss`` bound, read as UTC."""
    try:
        moment = dt.datetime.strptime(text, BOUND_FORMAT).replace(tzinfo=dt.timezone.utc)
    except ValueError as exc:
        raise TemplateError(f"date bound {text!r} is not yyyy/MM/dd'T'HH:mm:ss") from exc
    return int(moment.timestamp())


def parse_offset(text: str) -> int:
    """Microseconds of an offset such as ``-5_m`` or ``2_h``: units ``y`` (365
    days), ``d``, ``h`` and ``m``; any other unit means milliseconds."""
    m = _OFFSET.match(text.strip())
    if not m:
        raise TemplateError(f"offset {text!r} is not [-]N_unit")
    sign = -1 if m.group(1) else 1
    micros = _OFFSET_UNITS_MICROS.get(m.group(3), 1000)
    return sign * int(m.group(2)) * micros


def _ceil_seconds(ts: Column) -> Column:
    micros = F.unix_micros(ts)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint") + F.when(F.pmod(micros, F.lit(1_000_000)) > 0, 1).otherwise(0)


def start_column(kind: str, name: str) -> str:
    """Name of the column that holds where a series stands when a row begins."""
    return f"_{kind}_{name}"


def total(amounts: Sequence[int | Column]) -> int | Column:
    """The sum of plain numbers and Columns; a plain number if all are."""
    plain = sum(a for a in amounts if isinstance(a, int))
    columns = [a for a in amounts if not isinstance(a, int)]
    for column in columns:
        plain = column + plain if isinstance(plain, Column) or plain else column
    return plain


class Draws:
    """Hash draws for user-defined column kinds: ``draws(salt)`` is a 64-bit
    hash unique to the field, the row and ``salt``; ``draws.unit(salt)`` is
    that hash scaled to ``[0, 1)``."""

    def __init__(self, seed: int, path: str, ids: Sequence[Column]):
        self.seed, self.path, self.ids = seed, path, list(ids)

    def __call__(self, salt: str = "") -> Column:
        return draw(self.seed, f"{self.path}#{salt}", self.ids)

    def unit(self, salt: str = "") -> Column:
        return unit(self(salt))


class Compiler:
    """Compiles one template into a Column for one kind of row identity.

    ``ids`` identify a row for the hash (a row id, or workflow instance, cycle
    and position); ``now`` is the job's clock. After compiling, ``advanced`` says by
    how much a row moves each named series on: a number where every row moves it
    alike, else a Column. The caller adds the series' start to every row, in the
    column that is the key there.
    """

    def __init__(
        self,
        seed: int,
        ids: Sequence[Column],
        now: Column,
        *,
        functions: Mapping[str, Callable[..., Column]] | None = None,
        on_error: str = "fail",
    ):
        if on_error not in ("fail", "omit"):
            raise ValueError("on_error is 'fail' or 'omit'")
        self.seed = int(seed)
        self.ids = list(ids)
        self.now = now
        self.functions = dict(functions or {})
        self.on_error = on_error
        self.root: dict[str, Column] = {}
        self.omitted: list[str] = []
        self.advanced: dict[str, int | Column] = {}
        self._increments: dict[str, tuple[int, int, int]] = {}
        self._increment_use: dict[str, int] = {}
        self._times: list[Column] = []

    # -- structure ---------------------------------------------------------
    def compile(self, template: object) -> Column:
        """The template as a Column: a struct for an object root, an array for
        an array root, a scalar otherwise."""
        return self._node(template, "", {}, self.ids, top=True)

    def _node(self, value: object, path: str, scope: dict, ids: list[Column], top: bool = False) -> Column | None:
        try:
            if isinstance(value, dict):
                return self._object(value, path, ids)
            if isinstance(value, list):
                return self._array(value, path, scope, ids)
            if isinstance(value, str):
                return self._text(value, path, scope, ids)
            if isinstance(value, bool):
                return F.lit(value)
            if isinstance(value, int):
                return F.lit(value).cast("bigint")
            if isinstance(value, float):
                return F.lit(value).cast("double")
            if value is None:
                return F.lit(None).cast("string")
            raise TemplateError(f"unsupported template value {value!r} at {path or 'root'}")
        except TemplateError:
            if self.on_error == "omit" and not top:
                self.omitted.append(path)
                return None
            raise

    def _object(self, obj: dict, path: str, ids: list[Column]) -> Column:
        scope: dict[str, Column] = {}
        fields = []
        for key, val in obj.items():
            child_path = f"{path}.{key}" if path else key
            col = self._node(val, child_path, scope, ids)
            if col is None:
                continue
            if isinstance(val, str) and _CALL.match(val) and _CALL.match(val).group(1) in ("date", "now"):
                self._times.append(col)  # references return this same Column
            scope[key] = col
            self.root[child_path] = col
            fields.append(col.alias(key))
        if not fields:
            return F.lit(None).cast("struct<>")
        return F.struct(*fields)

    def _array(self, items: list, path: str, scope: dict, ids: list[Column]) -> Column:
        head = items[0] if items and isinstance(items[0], str) else None
        call = _CALL.match(head) if head else None
        if call and call.group(1) == "repeat":
            rest = items[1:]
            args = [parse_arg(a) for a in split_args(call.group(2))]
            count = F.lit(int(args[0].value)) if args else pick(draw(self.seed, f"{path}#repeat", ids), 11)

            def items_of(i: Column) -> Column:
                return self._items(rest, path, scope, ids + [i], offset=0)

            before = dict(self.advanced)
            # What one round adds to each series; the numbers among these hold for every round.
            per_round = self._advances(lambda: items_of(F.lit(0)))

            def rounds_add(series: str, rounds: Column) -> Column:
                if isinstance(per_round[series], int):
                    return rounds * F.lit(per_round[series])
                each = F.transform(F.array_repeat(F.lit(0), rounds.cast("int")), lambda _x, j: self._advances(lambda: items_of(j))[series].cast("bigint"))
                return F.aggregate(each, F.lit(0).cast("bigint"), lambda a, b: a + b)

            def one_round(_x: Column, i: Column) -> Column:
                self.advanced = before | {s: total([before.get(s, 0), rounds_add(s, i)]) for s in per_round}
                return items_of(i)

            after = before | {s: total([before.get(s, 0), rounds_add(s, count)]) for s in per_round}
            repeated = F.flatten(F.transform(F.array_repeat(F.lit(0), count.cast("int")), one_round))
            self.advanced = after
            return repeated
        if call and call.group(1) == "random" and not call.group(2).strip():
            return self._one_of(items[1:], path, scope, ids)
        return self._items(items, path, scope, ids, offset=0)

    def _one_of(self, items: list, path: str, scope: dict, ids: list[Column]) -> Column:
        """A one-item array. Only the item picked moves series on."""
        before, options, adds = dict(self.advanced), [], []
        for j, item in enumerate(items):
            place = f"{path}[{j + 1}]"
            add = self._advances(lambda: self._node(item, place, scope, ids + [F.lit(j)]))
            self.advanced = dict(before)
            col = self._node(item, place, scope, ids + [F.lit(j)])
            if col is not None:
                options.append((item, place, col))
                adds.append(add)
        self.advanced = before
        if not options:
            return F.array().cast("array<string>")
        chosen = (pick(draw(self.seed, f"{path}#random", ids), len(options)) + 1).cast("int")
        for series in sorted({s for add in adds for s in add}):
            each = [add.get(series, 0) for add in adds]
            added = F.element_at(F.array(*[F.lit(a).cast("bigint") for a in each]), chosen)
            self.advanced[series] = total([before.get(series, 0), added])
        return F.array(F.element_at(F.array(*self._alike(options)), chosen))

    def _advances(self, compile_part: Callable[[], object]) -> dict[str, int | Column]:
        """What a part of the template adds to each series, found by compiling it once for nothing else."""
        kept = self.advanced, self._increment_use, self.omitted
        self.advanced, self._increment_use, self.omitted = {}, dict(self._increment_use), []
        try:
            compile_part()
            return self.advanced
        finally:
            self.advanced, self._increment_use, self.omitted = kept

    def _items(self, items: list, path: str, scope: dict, ids: list[Column], offset: int) -> Column:
        kept = []
        for j, item in enumerate(items):
            place = f"{path}[{j + offset}]"
            col = self._node(item, place, scope, ids + [F.lit(j)])
            if col is not None:
                kept.append((item, place, col))
        return F.array(*self._alike(kept)) if kept else F.array().cast("array<string>")

    def _alike(self, items: list[tuple[object, str, Column]]) -> list[Column]:
        """The Columns of an array's items; objects get each other's fields, as nulls."""
        if not all(isinstance(item, dict) for item, _, _ in items):
            return [col for _, _, col in items]
        fields = [[k for k in item if f"{place}.{k}" in self.root] for item, place, _ in items]
        names = list(dict.fromkeys(k for own in fields for k in own))
        if all(own == names for own in fields):
            return [col for _, _, col in items]
        return [
            F.struct(*[(col.getField(k) if k in own else F.lit(None)).alias(k) for k in names])
            for own, (_, _, col) in zip(fields, items)
        ]

    # -- leaves ------------------------------------------------------------
    def _text(self, text: str, path: str, scope: dict, ids: list[Column]) -> Column:
        if text.startswith("this.") or text.startswith("cur."):
            return self._reference(text, scope)
        m = _CALL.match(text)
        if m and (m.group(1) in self.functions or hasattr(self, f"fn_{m.group(1)}")):
            args = [parse_arg(a) for a in split_args(m.group(2))]
            if m.group(1) in self.functions:
                values = [self._reference(a.ref, scope) if a.ref else a.value for a in args]
                return self.functions[m.group(1)](Draws(self.seed, path, ids), *values)
            return getattr(self, f"fn_{m.group(1)}")(args, path, scope, ids)
        return F.lit(text)

    def _reference(self, ref: str, scope: dict) -> Column:
        if ref.startswith("this."):
            target = ref[len("this."):]
            if target not in self.root:
                raise TemplateError(f"{ref} names no earlier field")
            return self.root[target]
        name = ref[len("cur."):]
        if name not in scope:
            raise TemplateError(f"{ref} names no earlier field of this object")
        return scope[name]

    def _value(self, arg: Arg, scope: dict) -> Column:
        return self._reference(arg.ref, scope) if arg.ref else F.lit(arg.value)

    # -- functions ---------------------------------------------------------
    def _bounds(self, args: list[Arg], scope: dict, default_lo, default_hi):
        lo = self._value(args[0], scope) if len(args) > 0 else F.lit(default_lo)
        hi = self._value(args[1], scope) if len(args) > 1 else F.lit(default_hi)
        return lo, hi

    def fn_integer(self, args, path, scope, ids):
        lo, hi = self._bounds(args, scope, 0, INT_MAX)
        span = hi.cast("bigint") - lo.cast("bigint") + F.lit(1)
        return (lo.cast("bigint") + pick(draw(self.seed, path, ids), span)).cast("int")

    def fn_long(self, args, path, scope, ids):
        lo, hi = self._bounds(args, scope, 0, LONG_MAX)
        wide = "decimal(38,0)"
        span = hi.cast(wide) - lo.cast(wide) + F.lit(1).cast(wide)
        return (lo.cast(wide) + F.pmod(draw(self.seed, path, ids).cast(wide), span)).cast("bigint")

    def fn_double(self, args, path, scope, ids):
        lo, hi = self._bounds(args, scope, 0.0, DOUBLE_MAX)
        value = lo.cast("double") + unit(draw(self.seed, path, ids)) * (hi.cast("double") - lo.cast("double"))
        return F.round(value, 4)

    def fn_boolean(self, args, path, scope, ids):
        return pick(draw(self.seed, path, ids), 2) == 0

    def _symbols(self, args, path, ids, alphabet: str) -> Column:
        if not args or not isinstance(args[0].value, int):
            raise TemplateError(f"{path}: the length is required")
        n = int(args[0].value)
        letters = [
            F.lit(alphabet).substr(pick(draw(self.seed, path, ids + [F.lit(i)]), len(alphabet)) + 1, F.lit(1))
            for i in range(n)
        ]
        return F.concat(*letters) if letters else F.lit("")

    def fn_alpha(self, args, path, scope, ids):
        return self._symbols(args, path, ids, LETTERS)

    def fn_alphaNumeric(self, args, path, scope, ids):
        return self._symbols(args, path, ids, ALPHANUMERIC)

    def fn_uuid(self, args, path, scope, ids):
        h = F.md5(F.concat_ws("|", F.lit(str(self.seed)), F.lit(path), *[i.cast("string") for i in ids]))
        variant = F.lit("89ab").substr(F.pmod(F.conv(h.substr(17, 1), 16, 10).cast("int"), F.lit(4)) + 1, F.lit(1))
        return F.concat(
            h.substr(1, 8), F.lit("-"), h.substr(9, 4), F.lit("-4"), h.substr(14, 3), F.lit("-"),
            variant, h.substr(18, 3), F.lit("-"), h.substr(21, 12),
        )

    def fn_random(self, args, path, scope, ids):
        if not args:
            raise TemplateError(f"{path}: random needs values")
        kinds = {type(a.value) for a in args if not a.ref}
        values = [self._value(a, scope) for a in args]
        if len(kinds) > 1:
            values = [v.cast("variant") for v in values]
        options = F.array(*values)
        return F.element_at(options, (pick(draw(self.seed, path, ids), len(values)) + 1).cast("int"))

    def fn_firstName(self, args, path, scope, ids):
        return F.element_at(F.array(*[F.lit(n) for n in FIRST_NAMES]), (pick(draw(self.seed, path, ids), len(FIRST_NAMES)) + 1).cast("int"))

    def fn_lastName(self, args, path, scope, ids):
        return F.element_at(F.array(*[F.lit(n) for n in LAST_NAMES]), (pick(draw(self.seed, path, ids), len(LAST_NAMES)) + 1).cast("int"))

    def _moment_seconds(self, arg: Arg, scope: dict, ceil: bool) -> Column:
        if arg.ref:
            ts = self._reference(arg.ref, scope)
            return _ceil_seconds(ts) if ceil else F.unix_seconds(ts)
        text = str(arg.value)
        if _OFFSET.match(text):
            ts = F.timestamp_micros(F.unix_micros(self.now) + F.lit(parse_offset(text)))
            return _ceil_seconds(ts) if ceil else F.unix_seconds(ts)
        return F.lit(parse_bound(text)).cast("bigint")

    def fn_date(self, args, path, scope, ids):
        lo = self._moment_seconds(args[0], scope, ceil=True) if args else F.lit(0).cast("bigint")
        hi = self._moment_seconds(args[1], scope, ceil=False) if len(args) > 1 else F.unix_seconds(self.now)
        if len(args) > 1 and not args[0].ref and not args[1].ref and not _OFFSET.match(str(args[0].value)):
            if not _OFFSET.match(str(args[1].value)) and parse_bound(str(args[0].value)) > parse_bound(str(args[1].value)):
                raise TemplateError(f"{path}: the lower date bound is after the upper one")
        span = hi - lo + F.lit(1)
        seconds = lo + pick(draw(self.seed, path, ids), span)
        return F.when(span > 0, F.timestamp_seconds(seconds)).otherwise(
            F.raise_error(F.lit(f"{path}: the lower date bound is after the upper one")).cast("timestamp")
        )

    def fn_timestamp(self, args, path, scope, ids):
        return F.unix_millis(self.fn_date(args, path, scope, ids))

    def fn_now(self, args, path, scope, ids):
        offset = parse_offset(str(args[0].value)) if args else 0
        return F.timestamp_micros(F.unix_micros(self.now) + F.lit(offset))

    def fn_nowTimestamp(self, args, path, scope, ids):
        return F.unix_millis(self.fn_now(args, path, scope, ids))

    def fn_stringMerge(self, args, path, scope, ids):
        if not args:
            raise TemplateError(f"{path}: stringMerge needs a delimiter")
        delim = str(args[0].value)
        parts = []
        for a in args[1:]:
            if a.ref:
                col = self._reference(a.ref, scope)
                if any(col is moment for moment in self._times):
                    utc_wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz"))
                    col = F.date_format(utc_wall, DATE_TEXT_FORMAT)
                parts.append(col.cast("string"))
            else:
                parts.append(F.lit(a.raw))
        return F.concat_ws(delim, *parts)

    def _series(self, kind: str, name: str, step: int | Column) -> Column:
        """Where the series stands; it then moves on by ``step``."""
        series = start_column(kind, name)
        so_far = self.advanced.get(series, 0)
        self.advanced[series] = total([so_far, step])
        return F.col(f"`{series}`") + F.lit(so_far)

    def fn_counter(self, args, path, scope, ids):
        if not args or not args[0].quoted or not args[0].value:
            raise TemplateError(f"{path}: counter needs a name")
        return self._series("counter", str(args[0].value), 1)

    def fn_randomIncrementLong(self, args, path, scope, ids):
        if not args or not args[0].quoted or not args[0].value:
            raise TemplateError(f"{path}: randomIncrementLong needs a name")
        name = str(args[0].value)
        base = int(args[1].value) if len(args) > 1 else 0
        lo = int(args[2].value) if len(args) > 2 else 0
        hi = int(args[3].value) if len(args) > 3 else LONG_MAX
        base, lo, hi = self._increments.setdefault(name, (base, lo, hi))
        use = self._increment_use.get(name, 0)
        self._increment_use[name] = use + 1
        wide = "decimal(38,0)"
        span = F.lit(hi).cast(wide) - F.lit(lo).cast(wide) + F.lit(1).cast(wide)
        step = (F.lit(lo).cast(wide) + F.pmod(draw(self.seed, f"increment:{name}", ids + [F.lit(use)]).cast(wide), span)).cast("bigint")
        return self._series("increment", name, step) + F.lit(base)


def load_template(body: str) -> object:
    """Parse a template's JSON text, keeping key order."""
    try:
        return json.loads(body)
    except json.JSONDecodeError as exc:
        raise TemplateError(f"template is not JSON: {exc}") from exc
