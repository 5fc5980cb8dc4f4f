"""Warehouse table definitions: declared schemas and column parsers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretrail.functions.columns import evaluate_once, reused
from caretrail.functions.text import read_code, read_date, read_number

# A card number is unique only within its site file. It comes first because the file paths share a
# common prefix, which would make the prefix comparison in Spark's sorter ineffective.
PATIENT_KEY = ["nid", "accessfilepath"]
FACILITY_KEY = ["hdd", "accessfilepath"]
GROUP_KEY = ["numgaac", "accessfilepath"]
PICKUP_KEY = ["idtarv", "accessfilepath"]
LOCATION_COLUMNS = ["provincia", "distrito", "designacao"]
FACILITY_COLUMNS = ["hdd", *LOCATION_COLUMNS]

# Sharding expressions: one shard per site file, or hash buckets of sites to reduce the file count.
SITE_HASH_EXPR = "xxhash64(accessfilepath)"
SITE_BUCKET_EXPR = f"pmod({SITE_HASH_EXPR}, 16)"

# Sort keys that determine a patient's first and last events. Nulls sort first.
PICKUP_ORDER = ["datatarv", "dataproxima", "idtarv"]
CONSULT_ORDER = ["dataseguimento", "dataproximaconsulta"]
RESULT_ORDER = ["dataresultado", "resultado"]


@dataclass(frozen=True)
class ColumnType:
    """A column's Spark type. If ``reader`` is set, it parses the column from a stored string."""

    type: str
    reader: Callable[[str], Column] | None = None

    @property
    def stored_type(self) -> str:
        """The column's Spark type on disk."""
        return "string" if self.reader else self.type


TEXT = ColumnType("string")
INT = ColumnType("int")
BIGINT = ColumnType("bigint")
TIMESTAMP = ColumnType("timestamp")
DATE = ColumnType("date", read_date)
NUMBER = ColumnType("double", read_number)
CODE = ColumnType("string", read_code)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. For event tables, ``event_date`` names the event date column."""

    name: str
    kinds: Mapping[str, ColumnType]
    event_date: str | None = None

    @property
    def columns(self) -> list[str]:
        """The names of the stored columns."""
        return list(self.kinds)

    @property
    def schema(self) -> str:
        """The on-disk schema as a DDL string."""
        return ", ".join(
            f"{name} {dtype.stored_type}" for name, dtype in self.kinds.items()
        )

    @property
    def file_name(self) -> str:
        """The name of the table's file or directory in a snapshot."""
        return f"{self.name}.parquet"

    def already_typed(self) -> Table:
        """Return this table's definition for data that is already parsed."""
        return replace(
            self,
            kinds={name: ColumnType(dtype.type) for name, dtype in self.kinds.items()},
        )

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse the date, number and code columns without dropping any rows."""
        return df.withColumns(self._readers)

    def typed_beside_stored(self, df: DataFrame) -> DataFrame:
        """Parse the columns and preserve each row's raw values in the ``stored`` struct."""
        return df.withColumns({**self._readers, "stored": F.struct(*self.columns)})

    def dated(self, df: DataFrame) -> DataFrame:
        """Return typed rows with a valid event date."""
        parse_exprs = {
            name: evaluate_once(expr) if name == self.event_date else expr
            for name, expr in self._readers.items()
        }
        return df.withColumns(parse_exprs).filter(F.isnotnull(self.event_date))

    def events(self, df: DataFrame) -> DataFrame:
        """Return typed rows with a card number and a valid event date."""
        return self.dated(df.filter(F.isnotnull("nid")))

    @property
    @reused
    def _readers(self) -> dict[str, Column]:
        return {
            name: dtype.reader(name)
            for name, dtype in self.kinds.items()
            if dtype.reader
        }


FACILITIES = Table(
    "t_hdd",
    {
        "hdd": TEXT,
        "provincia": TEXT,
        "distrito": TEXT,
        "designacao": TEXT,  # facility name
        "localidade": TEXT,
        "accessfilepath": TEXT,  # site file
    },
)
PATIENTS = Table(
    "t_paciente",
    {
        "nid": TEXT,  # card number
        "accessfilepath": TEXT,
        "hdd": TEXT,  # facility id
        "sexo": CODE,
        "datanasc": DATE,  # date of birth
        "idade": INT,  # age at enrolment, in years
        "meses": INT,  # additional months of age at enrolment
        "current_age": INT,
        "codproveniencia": CODE,  # point of entry into care
        "datadiagnostico": DATE,
        "dataabertura": DATE,  # enrolment date
        "datainiciotarv": DATE,  # treatment start date
        "datasaidatarv": DATE,  # exit date
        "codestado": CODE,  # exit reason
    },
)
PICKUPS = Table(
    "t_tarv",
    {
        "idtarv": BIGINT,  # row number within the site file
        "nid": TEXT,
        "accessfilepath": TEXT,
        "datatarv": DATE,
        "dataproxima": DATE,  # next scheduled pickup
        "dias": INT,  # days supplied
        "codregime": CODE,  # regimen
        "tipotarv": CODE,  # start, continuation, restart, change or transfer in
        "entered_at": TIMESTAMP,  # data entry timestamp; null for migrated rows
    },
    event_date="datatarv",
)
CONSULTS = Table(
    "t_seguimento",
    {
        "nid": TEXT,
        "accessfilepath": TEXT,
        "dataseguimento": DATE,
        "dataproximaconsulta": DATE,  # next scheduled consultation
        "gravidez": INT,  # 1 if pregnant
        "idade": INT,
        "estadiooms": CODE,  # clinical stage
        "entered_at": TIMESTAMP,
    },
    event_date="dataseguimento",
)
LAB_RESULTS = Table(
    "t_resultadoslaboratorio",
    {
        "nid": TEXT,
        "accessfilepath": TEXT,
        "codexame": CODE,  # test code
        "codparametro": CODE,  # unit of a CD4 result, or outcome of a PCR test
        "resultado": NUMBER,
        "dataresultado": DATE,
        "datapedido": DATE,  # request date
        "entered_at": TIMESTAMP,
    },
    event_date="dataresultado",
)
VITAL_SIGNS = Table(
    "t_observacaopaciente",
    {
        "nid": TEXT,
        "accessfilepath": TEXT,
        "dataobservacao": DATE,
        "codobservacao": CODE,  # vital sign type
        "valor": NUMBER,
    },
)
INTAKE_FORMS = Table(
    "t_adulto",
    {
        "nid": TEXT,
        "accessfilepath": TEXT,
        "gravida": INT,  # 1 if pregnant
        "codestadocivil": CODE,  # marital status
        "nrfilhos": INT,  # number of children
        "codnivel": CODE,  # education level
        "codprofissao": CODE,  # occupation
        "tipoaleitamento": CODE,  # infant feeding method
    },
)
GROUPS = Table(
    "t_gaac",
    {
        "numgaac": BIGINT,  # group number within the site file
        "accessfilepath": TEXT,
        "hdd": TEXT,
        "datainicio": DATE,  # start date
        "afinidade": CODE,  # relationship between members
        "datadesintegracao": DATE,  # end date
    },
    event_date="datainicio",
)
MEMBERSHIPS = Table(
    "t_gaac_actividades",
    {
        "nid": TEXT,
        "accessfilepath": TEXT,
        "numgaac": BIGINT,
        "datainscricao": DATE,  # membership start date
        "datasaida": DATE,  # membership end date
        "motivo": TEXT,  # reason for leaving
    },
)
TRACINGS = Table(
    "t_buscaactiva",
    {
        "nid": TEXT,
        "accessfilepath": TEXT,
        "datacomecoufaltar": DATE,  # first day missed
        "codmotivoabandono": CODE,  # reason for dropping out of care
        "codreferencia": TEXT,  # remarks
    },
    event_date="datacomecoufaltar",
)
MEDICINES = Table(
    "t_tratamentoseguimento",
    {
        "nid": TEXT,
        "accessfilepath": TEXT,
        "codtratamento": CODE,
        "datatratamento": DATE,
    },
)
EXTRACT_LINES = Table(
    "enrolment_lines",
    {"file_name": TEXT, "line_no": BIGINT, "vintage": TEXT, "line_text": TEXT},
)

CLINIC_TABLES = (
    FACILITIES,
    PATIENTS,
    PICKUPS,
    CONSULTS,
    LAB_RESULTS,
    VITAL_SIGNS,
    INTAKE_FORMS,
    GROUPS,
    MEMBERSHIPS,
    TRACINGS,
    MEDICINES,
)
ALL_TABLES = (*CLINIC_TABLES, EXTRACT_LINES)
