"""A plain-Python statement of the record rules, row by row, to check the Spark jobs
against on small tables."""

from __future__ import annotations

import hashlib
from xml.dom import minidom

# Column names and their tag spellings in priority order, per dataset (file prefix first).
DATASETS = {
    "netzanschlusspunkte": ("Netzanschlusspunkte_", [
        ("netzanschlusspunkt_mastr_nummer", ["NetzanschlusspunktMastrNummer", "NetzanschlusspunktMaStRNummer"]),
        ("lokation_mastr_nummer", ["LokationMaStRNummer", "LokationMastrNummer"]),
        ("melo", ["Messlokation", "MELO", "MeteringCode"]),
    ]),
    "lokationen": ("Lokationen_", [
        ("lokation_mastr_nummer", ["MastrNummer", "MaStRNummer", "LokationMaStRNummer", "LokationMastrNummer"]),
        ("verknuepfte_einheiten_mastr_nummern", ["VerknuepfteEinheitenMaStRNummern"]),
        ("netzanschlusspunkte_mastr_nummern", ["NetzanschlusspunkteMaStRNummern"]),
    ]),
}
_UNIT = [
    ("einheit_mastr_nummer", ["EinheitMastrNummer", "EinheitMaStRNummer"]),
    ("lokation_mastr_nummer", ["LokationMaStRNummer", "LokationMastrNummer"]),
    ("postleitzahl", ["Postleitzahl", "PLZ"]),
    ("ort", ["Ort", "Stadt", "Gemeinde"]),
    ("registrierungsdatum", ["Registrierungsdatum"]),
    ("inbetriebnahmedatum", ["Inbetriebnahmedatum"]),
    ("bruttoleistung_raw", ["Bruttoleistung"]),
    ("nettonennleistung_raw", ["Nettonennleistung"]),
    ("zugeordnetewirkleistungwechselrichter_raw",
     ["ZugeordneteWirkleistungWechselrichter", "ZUGEORDNETEWIRKLEISTUNGWECHSELRICHTER"]),
]
_NAME = ("namestromerzeugungseinheit", ["NameStromerzeugungseinheit", "NAMESTROMERZEUGUNGSEINHEIT"])
DATASETS["einheiten_solar"] = ("EinheitenSolar_", _UNIT + [
    ("speicheramgleichenort", ["SpeicherAmGleichenOrt", "SPEICHERAMGLEICHENORT"]), _NAME])
DATASETS["einheiten_stromspeicher"] = ("EinheitenStromSpeicher_", _UNIT + [
    ("eegmastrnummer", ["EEGMastrNummer", "EEGMaStRNummer", "EEGMASTRNUMMER"]), _NAME])


def dataset(source_file: str) -> str | None:
    if not source_file.lower().endswith(".xml"):
        return None
    for name, (prefix, _) in DATASETS.items():
        if source_file.startswith(prefix):
            return name
    return None


def _text(node) -> str:
    out = []
    for c in node.childNodes:
        if c.nodeType in (c.TEXT_NODE, c.CDATA_SECTION_NODE):
            out.append(c.data)
        elif c.nodeType == c.ELEMENT_NODE:
            out.append(_text(c))
    return "".join(out)


def children(record_xml: str) -> list[tuple[str, str]]:
    root = minidom.parseString(record_xml.encode("utf-8")).documentElement
    return [
        (c.localName or c.tagName.split(":")[-1], _text(c).strip())
        for c in root.childNodes if c.nodeType == c.ELEMENT_NODE
    ]


def fold(texts: list[str]) -> str:
    return "|".join(t for i, t in enumerate(texts) if i == 0 or t != "")


def folded(kids, tag: str) -> str:
    return fold([t for n, t in kids if n == tag])


def pick(kids, tags):
    for t in tags:
        v = folded(kids, t)
        if v != "":
            return v, t
    return None, None


def mapped(record_xml: str, name: str) -> dict:
    kids = children(record_xml)
    cols = DATASETS[name][1]
    values = {c: pick(kids, tags)[0] for c, tags in cols}
    joined = "\u001f".join("" if values[c] is None else values[c] for c, _ in cols)
    values["record_hash"] = hashlib.sha256(joined.encode("utf-8")).hexdigest()
    return values


def key_column(name: str) -> str:
    return DATASETS[name][1][0][0]


# ---------------------------------------------------------------- loads

CURRENT_TABLES = {
    "netzanschlusspunkte": "cur_netzanschlusspunkte",
    "lokationen": "cur_lokationen",
    "einheiten_solar": "cur_einheiten_solar",
    "einheiten_stromspeicher": "cur_einheiten_stromspeicher",
}
LINEAGE = ("record_hash", "export_date", "source_file", "run_id", "created_at_utc", "updated_at_utc")


def staged_winners(rows) -> dict:
    """rows: dicts with key, source_file, record_hash; one per key with the greatest
    (source_file, record_hash)."""
    best = {}
    for r in rows:
        k = r["key"]
        if k not in best or (r["source_file"], r["record_hash"]) > (best[k]["source_file"], best[k]["record_hash"]):
            best[k] = r
    return best


def merge(current: dict, winners: dict, name: str, export_date, run_id, run_time, touch=False) -> dict:
    """One upsert of a dataset: current maps key to a row dict with the lineage and
    register columns."""
    values = [c for c, _ in DATASETS[name][1][1:]]
    out = dict(current)
    for k, w in winners.items():
        old = current.get(k)
        if old is not None and not touch and (old["record_hash"] or "") == (w["record_hash"] or ""):
            continue
        row = {c: w[c] for c in values}
        row.update(record_hash=w["record_hash"], export_date=export_date, source_file=w["source_file"],
                   run_id=run_id, updated_at_utc=run_time,
                   created_at_utc=old["created_at_utc"] if old is not None else run_time)
        out[k] = row
    return out
