"""The tables of a graph snapshot and how to read them.

A snapshot is one folder holding one table per name.  Every table is read with
its declared schema, never an inferred one, so a scan reads only the footers
and the columns a plan asks for, and filters reach the Parquet reader.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schemas of the snapshot tables, in column order.
SNAPSHOT_SCHEMAS: dict[str, str] = {
    "papers": (
        "paper_id bigint, rank_value int, doi string, doc_type string, paper_title string, "
        "original_title string, book_title string, year int, pub_date date, publisher string, "
        "journal_id bigint, conference_series_id bigint, volume string, issue string, "
        "first_page string, last_page string, reference_count bigint, citation_count bigint, "
        "estimated_citation bigint, original_venue string, created_date date"
    ),
    "paper_author_affiliations": (
        "paper_id bigint, author_id bigint, affiliation_id bigint, author_sequence_number int, "
        "original_author string, original_affiliation string"
    ),
    "paper_references": "paper_id bigint, paper_reference_id bigint",
    "paper_citation_contexts": "paper_id bigint, paper_reference_id bigint, citation_context string",
    "paper_fields_of_study": "paper_id bigint, field_of_study_id bigint, score float",
    "paper_abstracts": "paper_id bigint, indexed_abstract string",
    "paper_embeddings": "entity_id bigint, data string",
    "fields_of_study": (
        "field_of_study_id bigint, rank_value int, normalized_name string, display_name string, "
        "main_type string, level int, paper_count bigint, citation_count bigint, created_date date"
    ),
    "field_of_study_children": "field_of_study_id bigint, child_field_of_study_id bigint",
    "affiliations": (
        "affiliation_id bigint, rank_value int, normalized_name string, display_name string, "
        "grid_id string, official_page string, wiki_page string, paper_count bigint, "
        "citation_count bigint, latitude float, longitude float, created_date date"
    ),
    "journals": (
        "journal_id bigint, rank_value int, normalized_name string, display_name string, "
        "issn string, publisher string, webpage string, paper_count bigint, "
        "citation_count bigint, created_date date"
    ),
    "conference_series": (
        "conference_series_id bigint, rank_value int, normalized_name string, "
        "display_name string, paper_count bigint, citation_count bigint, created_date date"
    ),
    "entity_embeddings": "entity_id bigint, entity_type string, data string",
}

ENTITY_TABLES = ["papers", "affiliations", "journals", "conference_series", "fields_of_study"]
RELATION_TABLES = [
    "paper_author_affiliations", "paper_references", "paper_fields_of_study",
    "paper_abstracts", "paper_embeddings", "field_of_study_children", "entity_embeddings",
]


def schema_of(name: str) -> StructType:
    """The declared schema of a snapshot table; ``KeyError`` for an unknown name."""
    if name not in SNAPSHOT_SCHEMAS:
        raise KeyError(f"unknown graph table: {name!r}")
    return StructType.fromDDL(SNAPSHOT_SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one snapshot table with its declared schema.

    The name is checked before any file is touched.
    """
    schema = schema_of(name)
    return spark.read.schema(schema).parquet(table_path(root, name))


class Snapshot:
    """Lazy access to the tables of one snapshot folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SNAPSHOT_SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)


# The tab-separated dump of the full graph: file path under the dump root and
# declared columns of each of its 19 tables, as published with the dataset, and the two
# vector tables that are delivered beside it.
DUMP_CATALOG: dict[str, tuple[str, str]] = {
    "Affiliations": ("mag/Affiliations.txt", "AffiliationId bigint, Rank int, NormalizedName string, DisplayName string, GridId string, OfficialPage string, WikiPage string, PaperCount bigint, CitationCount bigint, Latitude float, Longitude float, CreatedDate date"),
    "Authors": ("mag/Authors.txt", "AuthorId bigint, Rank int, NormalizedName string, DisplayName string, LastKnownAffiliationId bigint, PaperCount bigint, CitationCount bigint, CreatedDate date"),
    "ConferenceInstances": ("mag/ConferenceInstances.txt", "ConferenceInstanceId bigint, NormalizedName string, DisplayName string, ConferenceSeriesId bigint, Location string, OfficialUrl string, StartDate date, EndDate date, AbstractRegistrationDate date, SubmissionDeadlineDate date, NotificationDueDate date, FinalVersionDueDate date, PaperCount bigint, CitationCount bigint, Latitude float, Longitude float, CreatedDate date"),
    "ConferenceSeries": ("mag/ConferenceSeries.txt", "ConferenceSeriesId bigint, Rank int, NormalizedName string, DisplayName string, PaperCount bigint, CitationCount bigint, CreatedDate date"),
    "EntityRelatedEntities": ("advanced/EntityRelatedEntities.txt", "EntityId bigint, EntityType string, RelatedEntityId bigint, RelatedEntityType string, RelatedType int, Score float"),
    "FieldOfStudyChildren": ("advanced/FieldOfStudyChildren.txt", "FieldOfStudyId bigint, ChildFieldOfStudyId bigint"),
    "FieldsOfStudy": ("advanced/FieldsOfStudy.txt", "FieldOfStudyId bigint, Rank int, NormalizedName string, DisplayName string, MainType string, Level int, PaperCount bigint, CitationCount bigint, CreatedDate date"),
    "Journals": ("mag/Journals.txt", "JournalId bigint, Rank int, NormalizedName string, DisplayName string, Issn string, Publisher string, Webpage string, PaperCount bigint, CitationCount bigint, CreatedDate date"),
    "PaperAbstractsInvertedIndex": ("nlp/PaperAbstractsInvertedIndex.txt", "PaperId bigint, IndexedAbstract string"),
    "PaperAuthorAffiliations": ("mag/PaperAuthorAffiliations.txt", "PaperId bigint, AuthorId bigint, AffiliationId bigint, AuthorSequenceNumber int, OriginalAuthor string, OriginalAffiliation string"),
    "PaperCitationContexts": ("nlp/PaperCitationContexts.txt", "PaperId bigint, PaperReferenceId bigint, CitationContext string"),
    "PaperFieldsOfStudy": ("advanced/PaperFieldsOfStudy.txt", "PaperId bigint, FieldOfStudyId bigint, Score float"),
    "PaperLanguages": ("nlp/PaperLanguages.txt", "PaperId bigint, LanguageCode string"),
    "PaperRecommendations": ("advanced/PaperRecommendations.txt", "PaperId bigint, RecommendedPaperId bigint, Score float"),
    "PaperReferences": ("mag/PaperReferences.txt", "PaperId bigint, PaperReferenceId bigint"),
    "PaperResources": ("mag/PaperResources.txt", "PaperId bigint, ResourceType int, ResourceUrl string, SourceUrl string, RelationshipType int"),
    "PaperUrls": ("mag/PaperUrls.txt", "PaperId bigint, SourceType int, SourceUrl string"),
    "Papers": ("mag/Papers.txt", "PaperId bigint, Rank int, Doi string, DocType string, PaperTitle string, OriginalTitle string, BookTitle string, Year int, Date date, Publisher string, JournalId bigint, ConferenceSeriesId bigint, ConferenceInstanceId bigint, Volume string, Issue string, FirstPage string, LastPage string, ReferenceCount bigint, CitationCount bigint, EstimatedCitation bigint, OriginalVenue string, CreatedDate date"),
    "EntityEmbeddings": ("embeddings/EntityEmbeddings.txt", "EntityId bigint, EntityType string, Data string"),
    "PaperEmbeddings": ("embeddings/PaperEmbeddings.txt", "EntityId bigint, Data string"),
    "RelatedFieldOfStudy": ("advanced/RelatedFieldOfStudy.txt", "FieldOfStudyId1 bigint, Type1 string, FieldOfStudyId2 bigint, Type2 string, Rank float"),
}


def read_dump_table(spark: SparkSession, dump_root: str, name: str, quoting: bool = False) -> DataFrame:
    """Read one headerless tab-separated dump table with its declared schema.

    Bad fields read as NULL rather than failing the job.  Quoting is off by
    default, because a field that opens with an unmatched quote would otherwise
    swallow the rest of its line.
    """
    if name not in DUMP_CATALOG:
        raise KeyError(f"unknown dump table: {name!r}")
    rel_path, ddl = DUMP_CATALOG[name]
    reader = (spark.read.schema(StructType.fromDDL(ddl))
              .option("sep", "\t").option("header", "false").option("mode", "PERMISSIVE"))
    if not quoting:
        reader = reader.option("quote", "")
    return reader.csv(f"{dump_root.rstrip('/')}/{rel_path}")


# Snapshot columns whose names differ from the dump's in more than their form.
RENAMED = {"Rank": "rank_value", "Date": "pub_date"}


def dump_name(table: str) -> str:
    """Name in the dump of a snapshot table."""
    return "PaperAbstractsInvertedIndex" if table == "paper_abstracts" else "".join(w.capitalize() for w in table.split("_"))


def snapshot_column(name: str) -> str:
    """Snapshot name of a dump column, for example paper_id for PaperId."""
    return RENAMED.get(name) or re.sub("(?<!^)(?=[A-Z])", "_", name).lower()


def read_dump_as_snapshot(spark: SparkSession, dump_root: str, table: str) -> DataFrame:
    """A dump table under the snapshot's table and column names; columns the snapshot lacks are left out.

    Lines end at line feeds only and fields at tabs only, so quotes, backslashes and spaces stay.
    Empty fields and fields of another type than declared are null.
    """
    path, ddl = DUMP_CATALOG[dump_name(table)]
    names = [snapshot_column(f.name) for f in StructType.fromDDL(ddl)]
    lines = spark.read.option("lineSep", "\n").text(f"{dump_root.rstrip('/')}/{path}")
    fields = lines.select(F.split("value", "\t", -1).alias("f"))
    return fields.select(*[F.nullif(F.get("f", F.lit(names.index(c.name))), F.lit("")).try_cast(c.dataType).alias(c.name)
                           for c in schema_of(table)])
