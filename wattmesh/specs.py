"""Dataset specs: the four register datasets, their columns and source tag spellings.

A spec drives everything that is dataset specific: which landed files belong to the
dataset, which XML children feed which column (first non-empty spelling wins), the
column order of the fingerprint, and the stage and current table layouts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Field:
    column: str
    tags: tuple[str, ...]


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    file_prefix: str
    current_table: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].column

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    @property
    def value_columns(self) -> list[str]:
        """Register columns other than the key."""
        return self.columns[1:]

    @property
    def current_columns(self) -> list[str]:
        return [self.key, *LINEAGE_COLUMNS, *self.value_columns]

    def current_schema(self) -> T.StructType:
        types = {"created_at_utc": T.TimestampType(), "updated_at_utc": T.TimestampType()}
        return T.StructType(
            [T.StructField(c, types.get(c, T.StringType())) for c in self.current_columns]
        )


# Lineage columns of a current table, in table order after the key.
LINEAGE_COLUMNS = (
    "record_hash",
    "export_date",
    "source_file",
    "run_id",
    "created_at_utc",
    "updated_at_utc",
)

# Unit columns shared by the solar and storage datasets (tag spellings in priority order).
_UNIT_HEAD = (
    Field("einheit_mastr_nummer", ("EinheitMastrNummer", "EinheitMaStRNummer")),
    Field("lokation_mastr_nummer", ("LokationMaStRNummer", "LokationMastrNummer")),
    Field("postleitzahl", ("Postleitzahl", "PLZ")),
    Field("ort", ("Ort", "Stadt", "Gemeinde")),
    Field("registrierungsdatum", ("Registrierungsdatum",)),
    Field("inbetriebnahmedatum", ("Inbetriebnahmedatum",)),
    Field("bruttoleistung_raw", ("Bruttoleistung",)),
    Field("nettonennleistung_raw", ("Nettonennleistung",)),
    Field(
        "zugeordnetewirkleistungwechselrichter_raw",
        ("ZugeordneteWirkleistungWechselrichter", "ZUGEORDNETEWIRKLEISTUNGWECHSELRICHTER"),
    ),
)
_UNIT_NAME = Field(
    "namestromerzeugungseinheit", ("NameStromerzeugungseinheit", "NAMESTROMERZEUGUNGSEINHEIT")
)

CONNECTION_POINTS = DatasetSpec(
    name="netzanschlusspunkte",
    file_prefix="Netzanschlusspunkte_",
    current_table="cur_netzanschlusspunkte",
    fields=(
        Field(
            "netzanschlusspunkt_mastr_nummer",
            ("NetzanschlusspunktMastrNummer", "NetzanschlusspunktMaStRNummer"),
        ),
        Field("lokation_mastr_nummer", ("LokationMaStRNummer", "LokationMastrNummer")),
        Field("melo", ("Messlokation", "MELO", "MeteringCode")),
    ),
)

LOCATIONS = DatasetSpec(
    name="lokationen",
    file_prefix="Lokationen_",
    current_table="cur_lokationen",
    fields=(
        Field(
            "lokation_mastr_nummer",
            ("MastrNummer", "MaStRNummer", "LokationMaStRNummer", "LokationMastrNummer"),
        ),
        Field("verknuepfte_einheiten_mastr_nummern", ("VerknuepfteEinheitenMaStRNummern",)),
        Field("netzanschlusspunkte_mastr_nummern", ("NetzanschlusspunkteMaStRNummern",)),
    ),
)

SOLAR = DatasetSpec(
    name="einheiten_solar",
    file_prefix="EinheitenSolar_",
    current_table="cur_einheiten_solar",
    fields=(
        *_UNIT_HEAD,
        Field("speicheramgleichenort", ("SpeicherAmGleichenOrt", "SPEICHERAMGLEICHENORT")),
        _UNIT_NAME,
    ),
)

STORAGE = DatasetSpec(
    name="einheiten_stromspeicher",
    file_prefix="EinheitenStromSpeicher_",
    current_table="cur_einheiten_stromspeicher",
    fields=(
        *_UNIT_HEAD,
        Field("eegmastrnummer", ("EEGMastrNummer", "EEGMaStRNummer", "EEGMASTRNUMMER")),
        _UNIT_NAME,
    ),
)

# Wind units, loaded only by states that ask for them.
WIND = DatasetSpec(
    name="einheiten_wind",
    file_prefix="EinheitenWind_",
    current_table="cur_einheiten_wind",
    fields=(
        *_UNIT_HEAD[:2],
        Field("nabenhoehe", ("Nabenhoehe",)),
        Field("bruttoleistung_raw", ("Bruttoleistung",)),
    ),
)

# Load order of a refresh.
DATASETS: tuple[DatasetSpec, ...] = (CONNECTION_POINTS, LOCATIONS, SOLAR, STORAGE)
BY_NAME = {d.name: d for d in DATASETS}


def tags_of(*specs: DatasetSpec) -> frozenset[str]:
    """Every tag spelling that feeds a column of these datasets."""
    return frozenset(tag for spec in specs for field in spec.fields for tag in field.tags)


CUSTOMER_COLUMNS = (
    "meteringcode",
    "crm_customer_id",
    "crm_account_id",
    "gcid",
    "abn_nr",
    "abn_plz",
    "abn_ort",
    "abn_strasse",
    "abn_hausnr",
)

RUN_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("fetch_ts_utc", T.TimestampType()),
        T.StructField("download_page_url", T.StringType()),
        T.StructField("download_url", T.StringType()),
        T.StructField("local_filename", T.StringType()),
        T.StructField("file_size_bytes", T.LongType()),
        T.StructField("sha256", T.StringType()),
        T.StructField("export_date", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

REFRESH_RESULT_COLUMNS = (
    "dataset",
    "key",
    "record_hash",
    "export_date",
    "source_file",
    "run_id",
    "created_at_utc",
    "updated_at_utc",
)
