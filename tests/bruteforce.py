"""Plain-Python versions of the jobs, written from the rules alone, row by
row with the ``json`` module.  Tests compare the Spark jobs with these on
small tables; nothing here touches Spark."""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import zlib
from collections import Counter, defaultdict
from decimal import Decimal

US_CORE = "http://hl7.org/fhir/us/core/StructureDefinition/"
FHIR_CORE = "http://hl7.org/fhir/StructureDefinition/"
LIFE_YEARS_BASE = "http://synthetichealth.github.io/synthea/"


class DuplicateKey(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise DuplicateKey("duplicate key")
    return dict(pairs)


def _no_constant(name):
    raise ValueError(name)


def loads(text: str, allow_duplicates: bool = False):
    return json.loads(
        text,
        object_pairs_hook=None if allow_duplicates else _pairs,
        parse_float=Decimal,
        parse_constant=_no_constant,
    )


def verdict(name: str, content: bytes):
    """(reason or None, value) under the strict rules."""
    data = content
    if name.endswith(".gz"):
        try:
            data = gzip.decompress(content)
        except (OSError, EOFError, zlib.error):
            return "compression", None
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "encoding", None
    if text.startswith("\ufeff"):
        text = text[1:]
    try:
        loads(text, allow_duplicates=True)
    except ValueError:
        return "syntax", None
    try:
        return None, loads(text)
    except DuplicateKey:
        return "duplicate_key", None


def file_name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def ignored(path: str, size: int) -> bool:
    return file_name(path).startswith("_") or size == 0


def canonical(v) -> str:
    """Canonical text: sorted keys, numbers normalised."""

    def norm(x):
        if isinstance(x, dict):
            return {k: norm(x[k]) for k in sorted(x)}
        if isinstance(x, list):
            return [norm(e) for e in x]
        if isinstance(x, bool) or x is None or isinstance(x, str):
            return x
        if isinstance(x, (int, Decimal)):
            d = Decimal(x).normalize()
            return "#num:" + format(d, "f")
        return x

    return json.dumps(norm(v), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


# --- value readers ----------------------------------------------------------


def get(v, *path):
    for p in path:
        if isinstance(p, int):
            if not isinstance(v, list) or p >= len(v):
                return None
            v = v[p]
        else:
            if not isinstance(v, dict) or p not in v:
                return None
            v = v[p]
    return v


def string(v):
    return v if isinstance(v, str) else None


def text(v):
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, Decimal)):
        return format(Decimal(v).normalize(), "f")
    return None


def date(v):
    import datetime

    s = string(v)
    if s is None:
        return None
    m = re.match(r"^(\d{4})-(\d{2})-(\d{2})", s, re.ASCII)
    if m:
        parts = m.groups()
    elif re.fullmatch(r"\d{4}-\d{2}", s, re.ASCII):
        parts = (s[:4], s[5:7], "01")
    elif re.fullmatch(r"\d{4}", s, re.ASCII):
        parts = (s, "01", "01")
    else:
        return None
    try:
        return datetime.date(int(parts[0]), int(parts[1]), int(parts[2]))
    except ValueError:
        return None


def upper(s):
    return s.upper() if s is not None else None


def as_list(v):
    if isinstance(v, list):
        return v
    if isinstance(v, dict):
        return list(v.values())
    return None


def dmin(values):
    vs = [x for x in values if x is not None]
    return min(vs) if vs else None


# --- entries and models -----------------------------------------------------


def entries(raw):
    """Yield (source_file, entry_pos, patient_id, entry) over raw rows of
    (source_file, json_string)."""
    for source_file, js in raw:
        doc = loads(js, allow_duplicates=True)
        if not isinstance(doc, dict) or not isinstance(doc.get("entry"), list):
            continue
        pid = string(get(doc, "entry", 0, "fullUrl"))
        for i, e in enumerate(doc["entry"]):
            yield source_file, i, pid, e


def is_patient(e):
    return upper(string(get(e, "resource", "resourceType"))) == "PATIENT"


def is_condition(e):
    return upper(string(get(e, "request", "url"))) == "CONDITION"


ID_TYPES = ["Medical Record Number", "Social Security Number", "Driver's License", "Passport Number"]
EXTS = [
    (US_CORE + "us-core-race", ("extension", 0, "valueCoding", "display")),
    (US_CORE + "us-core-ethnicity", ("extension", 0, "valueCoding", "display")),
    (US_CORE + "us-core-birthsex", ("valueCode",)),
    (FHIR_CORE + "birthPlace", ("valueAddress", "city")),
    (FHIR_CORE + "birthPlace", ("valueAddress", "state")),
    (FHIR_CORE + "birthPlace", ("valueAddress", "country")),
    (FHIR_CORE + "patient-mothersMaidenName", ("valueString",)),
    (LIFE_YEARS_BASE + "disability-adjusted-life-years", ("valueDecimal",)),
    (LIFE_YEARS_BASE + "quality-adjusted-life-years", ("valueDecimal",)),
]


def _coord(addr, name):
    for i in (0, 1):
        slot = get(addr, "extension", 0, "extension", i)
        if string(get(slot, "url")) == name:
            v = get(slot, "valueDecimal")
            if isinstance(v, bool):
                return None
            if isinstance(v, (int, Decimal)):
                return float(v)
            if isinstance(v, str):
                try:
                    return float(v)
                except ValueError:
                    return None
            return None
    return None


def patients(raw, keep_incomplete=False):
    """patient_id -> 33-column tuple."""
    contrib = defaultdict(list)
    for sf, pos, pid, e in entries(raw):
        if not is_patient(e):
            continue
        r = get(e, "resource")
        ids, exts, addrs = (as_list(get(r, k)) for k in ("identifier", "extension", "address"))
        if not keep_incomplete and not (ids and exts and addrs):
            continue
        contrib[pid].append(((sf, pos), r, ids or [], exts or [], addrs or []))
    out = {}
    for pid, items in contrib.items():
        idv = [
            dmin(text(get(i, "value")) for _, _, ids, _, _ in items for i in ids if string(get(i, "type", "text")) == t)
            for t in ID_TYPES
        ]
        exv = [
            dmin(text(get(x, *p)) for _, _, _, exts, _ in items for x in exts if string(get(x, "url")) == u)
            for u, p in EXTS
        ]
        _, r, _, _, addrs = min(items, key=lambda it: it[0])
        a = addrs[0] if addrs else None
        code = exv[2]
        birth_sex = "MALE" if code == "M" else "FEMALE" if code == "F" else "UNKNOWN"
        mar = text(get(r, "maritalStatus", "text"))
        marital = "MARRIED" if mar == "M" else "SINGLE" if mar == "S" else upper(mar)
        death = date(get(r, "deceasedDateTime"))
        mb = text(get(r, "multipleBirthBoolean"))
        out[pid] = (
            pid, idv[0], idv[1], idv[2], idv[3],
            upper(text(get(r, "name", 0, "family"))),
            upper(text(get(r, "name", 0, "given", 0))),
            upper(text(get(r, "name", 0, "prefix", 0))),
            upper(text(get(r, "gender"))),
            birth_sex, upper(exv[0]), upper(exv[1]), marital,
            date(get(r, "birthDate")),
            upper(mb if mb is not None else "Unknown"),
            upper(exv[3]), upper(exv[5]), upper(exv[4]),
            death, "UNKNOWN" if death is None else "TRUE",
            upper(exv[6]),
            upper(text(get(a, "line", 0))), upper(text(get(a, "line", 1))), upper(text(get(a, "line", 2))),
            upper(text(get(a, "city"))), upper(text(get(a, "state"))), upper(text(get(a, "country"))),
            text(get(a, "postalCode")),
            _coord(a, "latitude"), _coord(a, "longitude"),
            exv[7], exv[8], 1,
        )
    return out


def conditions(raw, link="first_entry"):
    rows = []
    for sf, pos, pid, e in entries(raw):
        if not is_condition(e):
            continue
        coding = get(e, "resource", "code", "coding")
        if not isinstance(coding, list):
            continue
        r = get(e, "resource")
        key = pid if link == "first_entry" else string(get(r, "subject", "reference"))
        for c in coding:
            rows.append((
                string(get(e, "fullUrl")), key, text(get(c, "code")), upper(text(get(c, "display"))),
                upper(text(get(r, "code", "text"))),
                date(get(r, "assertedDate")), date(get(r, "onsetDateTime")), date(get(r, "abatementDateTime")),
                upper(text(get(r, "verificationStatus"))), upper(text(get(r, "clinicalStatus"))), 1,
            ))
    return rows


def conditions_by_sex(pats, conds):
    c = Counter()
    for row in conds:
        pid = row[1]
        if pid is not None and pid in pats:
            c[(pats[pid][8], row[3])] += 1
    return c


def load_report(landed, raw_paths):
    """file_path -> (status, rows_loaded, reason)."""
    out = {}
    for path, size, content in landed:
        if ignored(path, size):
            out[path] = ("ignored", 0, None)
        elif path in raw_paths:
            out[path] = ("already_loaded", 0, None)
        else:
            reason, _ = verdict(file_name(path), bytes(content))
            out[path] = ("rejected", 0, reason) if reason else ("loaded", 1, None)
    return out


def content_hash(v) -> str:
    return hashlib.sha256(canonical(v).encode()).hexdigest()
