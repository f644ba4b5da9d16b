"""Runnable jobs over one snapshot folder, each a function of (spark, root).

Each function reads the tables it needs with their declared schemas, applies
the operators with their documented defaults, and returns a DataFrame.  Jobs
that store results write under the session's shared checkpoint folder (or an
``out`` folder the caller names) and return what they stored.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scigraph.operators import (citations, classify, collaboration, counts, disambiguation, embedding, entities,
                                exports, fields, growth, impact, links, ner, quality, recommend, similarity, tagging, text, topics)
from scigraph.plans import releases
from scigraph.plans.storage import newest_complete, read_back, replace_table
from scigraph.session import scalar, shared_dir
from scigraph.sources import abstracts, csv_io, vectors
from scigraph.sources.tables import ENTITY_TABLES, RELATION_TABLES, Snapshot


def _outputs(spark: SparkSession, root: str) -> str:
    """The folder for the tables that jobs store of this snapshot, with one subfolder per application."""
    snapshot = f"{root.rstrip('/').rpartition('/')[2]}-{crc32(root.rstrip('/').encode()):08x}"
    return shared_dir(spark, f"outputs/{snapshot}")


def _out(spark: SparkSession, root: str, out: str | None, name: str) -> str:
    """``out``, or a folder of this application's own, so that no other run replaces what it reads."""
    return out or f"{_outputs(spark, root)}/{spark.sparkContext.applicationId}/{name}"


def latest_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` of the last run that finished it, whichever application that was.

    ``name`` is the job's, followed by the table's if the job stores several:
    ``author_entities``, ``snapshot/papers``.  Tables of runs that broke off are
    passed over, so a rerun takes the place of an earlier table once it is whole.
    """
    path = newest_complete(spark, _outputs(spark, root), name)
    if path is None:
        raise ValueError(f"no run has stored {name} for this snapshot")
    return read_back(spark, path)


# -- loading -----------------------------------------------------------------

def scan_graph_table(spark: SparkSession, root: str, name: str = "papers") -> DataFrame:
    """Rows of one named snapshot table, unchanged."""
    return Snapshot(spark, root).table(name)


def scan_entity_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vectors.entity_vectors(Snapshot(spark, root).entity_embeddings)


def scan_paper_vectors(spark: SparkSession, root: str) -> DataFrame:
    return vectors.paper_vectors(Snapshot(spark, root).paper_embeddings)


def abstract_text(spark: SparkSession, root: str) -> DataFrame:
    return abstracts.abstract_text(Snapshot(spark, root).paper_abstracts)


def invalid_abstracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the quarantined abstract rows with their reason and returns them."""
    path = _out(spark, root, out, "invalid_abstracts")
    replace_table(abstracts.invalid_abstracts(Snapshot(spark, root).paper_abstracts), path)
    return read_back(spark, path)


def entity_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return counts.table_counts({name: t.table(name) for name in ENTITY_TABLES})


def relation_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return counts.table_counts({name: t.table(name) for name in RELATION_TABLES})


def graph_statistics_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """(table_name, kind, row_count) for the twelve tables, written as the report table."""
    t = Snapshot(spark, root)
    entity = counts.table_counts({n: t.table(n) for n in ENTITY_TABLES}).withColumn("kind", F.lit("entity"))
    relation = (counts.table_counts({n: t.table(n) for n in RELATION_TABLES})
                .withColumn("kind", F.lit("relation")))
    report = entity.unionByName(relation).select("table_name", "kind", "row_count")
    path = _out(spark, root, out, "graph_statistics_report")
    replace_table(report.coalesce(1), path)
    return read_back(spark, path)


def snapshot_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store every snapshot table under one folder and report (table_name, rows, distinct_rows).

    Each table is written with its declared schema, replacing an earlier write
    of the same snapshot, and the counts are taken from the stored copy.
    """
    t = Snapshot(spark, root)
    base = _out(spark, root, out, "snapshot")
    parts = []
    for name in ENTITY_TABLES + RELATION_TABLES:
        path = f"{base}/{name}"
        replace_table(t.table(name), path)
        stored = spark.read.schema(t.table(name).schema).parquet(path)
        # One grouping pass over whole rows gives both counts; grouping treats
        # NULL as equal to NULL and NaN as equal to NaN.
        copies = stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(copies.agg(F.sum("_copies").cast("bigint").alias("rows"),
                                F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"),
                             F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                             "distinct_rows"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# -- collaboration -------------------------------------------------------------

def coauthor_edges(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.coauthor_edges(Snapshot(spark, root).paper_author_affiliations)


def author_degree(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.author_degree(Snapshot(spark, root).paper_author_affiliations)


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.degree_distribution(Snapshot(spark, root).paper_author_affiliations)


def coauthor_degree_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes per-author degrees and the degree histogram; returns the histogram."""
    base = _out(spark, root, out, "coauthor_degree_report")
    degrees = collaboration.author_degree(Snapshot(spark, root).paper_author_affiliations)
    replace_table(degrees, f"{base}/author_degree")
    stored = read_back(spark, f"{base}/author_degree")
    replace_table(collaboration.degree_histogram(stored), f"{base}/degree_histogram")
    return read_back(spark, f"{base}/degree_histogram")


def author_productivity(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return collaboration.author_productivity(t.paper_author_affiliations, t.papers)


def collaboration_components(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.collaboration_components(Snapshot(spark, root).paper_author_affiliations)


def author_clustering_coefficient(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.author_clustering_coefficient(Snapshot(spark, root).paper_author_affiliations)


def institution_collaboration(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.institution_collaboration(Snapshot(spark, root).paper_author_affiliations)


def collaborator_recommendation(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.collaborator_recommendation(Snapshot(spark, root).paper_author_affiliations)


def approx_author_degree(spark: SparkSession, root: str) -> DataFrame:
    return collaboration.approx_author_degree(Snapshot(spark, root).paper_author_affiliations)


def affiliation_geo_output(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return collaboration.affiliation_geo_output(t.paper_author_affiliations, t.affiliations, t.papers)


def collaboration_growth(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return growth.collaboration_growth(t.paper_author_affiliations, t.papers)


def collaboration_distance(spark: SparkSession, root: str, start: int | None = None) -> DataFrame:
    """Steps from ``start``, by default the author with most co-authors (of several, the smallest id)."""
    paa = Snapshot(spark, root).paper_author_affiliations
    if start is None:
        start = scalar(collaboration.author_degree(paa).orderBy(F.desc("degree"), "author_id").limit(1))
    return growth.collaboration_distance(paa, start)


def author_entities(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the author table of the graph and returns it."""
    t = Snapshot(spark, root)
    path = _out(spark, root, out, "author_entities")
    replace_table(entities.author_entities(t.paper_author_affiliations, t.papers, t.paper_references), path)
    return read_back(spark, path)


# -- citations -----------------------------------------------------------------

def citation_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return citations.citation_counts(t.paper_references, t.papers)


def journal_impact(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return impact.journal_impact(t.journals, t.papers, t.paper_references)


def institution_impact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes every paper's score and returns the mean score of each institution's papers."""
    t = Snapshot(spark, root)
    path = _out(spark, root, out, "paper_scores")
    replace_table(impact.paper_scores(t.papers, t.paper_references, t.paper_fields_of_study, t.fields_of_study), path)
    return impact.institution_impact(t.affiliations, t.paper_author_affiliations, read_back(spark, path))


def citation_context_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes every sentence that cites a paper and returns the counts per paper."""
    t = Snapshot(spark, root)
    path = _out(spark, root, out, "citing_sentences")
    replace_table(impact.citing_sentences(t.paper_references, t.paper_citation_contexts), path)
    return impact.citation_context_counts(t.papers, t.paper_references, read_back(spark, path))


def cocitation_counts(spark: SparkSession, root: str) -> DataFrame:
    return citations.cocitation_counts(Snapshot(spark, root).paper_references)


def top_cocited_pairs(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    return citations.top_cocited_pairs(Snapshot(spark, root).paper_references, n)


def bibliographic_coupling(spark: SparkSession, root: str) -> DataFrame:
    return citations.bibliographic_coupling(Snapshot(spark, root).paper_references)


def citation_age_distribution(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return citations.citation_age_distribution(t.paper_references, t.papers)


def paper_pagerank(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return citations.paper_pagerank(t.paper_references, t.papers)


def venue_citation_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return citations.venue_citation_counts(t.paper_references, t.papers, t.journals)


def field_citation_flow(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return citations.field_citation_flow(t.paper_references, t.papers, t.paper_fields_of_study,
                                         t.fields_of_study)


def author_self_citations(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return citations.author_self_citations(t.paper_references, t.paper_author_affiliations)


def author_h_index(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return citations.author_h_index(t.paper_references, t.paper_author_affiliations)


def approx_citation_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return citations.approx_citation_quantiles(t.paper_references, t.papers, t.paper_fields_of_study,
                                               t.fields_of_study)


def clean_references(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the cleaned citation table and the dropped rows; returns the cleaned table."""
    t = Snapshot(spark, root)
    kept, dropped = citations.clean_references(t.paper_references, t.papers)
    base = _out(spark, root, out, "clean_references")
    replace_table(kept, f"{base}/citations")
    replace_table(dropped, f"{base}/dropped")
    return read_back(spark, f"{base}/citations")


# -- fields and trends ---------------------------------------------------------------

def _name(t: Snapshot, name: str | None) -> str:
    return name if name is not None else fields.default_field_name(t.fields_of_study)


def papers_per_year(spark: SparkSession, root: str) -> DataFrame:
    return fields.papers_per_year(Snapshot(spark, root).papers)


def field_by_name(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    t = Snapshot(spark, root)
    return fields.field_by_name(t.fields_of_study, _name(t, name))


def papers_in_field(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    t = Snapshot(spark, root)
    return fields.papers_in_field(t.papers, t.paper_fields_of_study, t.fields_of_study, _name(t, name))


def field_papers_per_year(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    t = Snapshot(spark, root)
    return fields.field_papers_per_year(t.papers, t.paper_fields_of_study, t.fields_of_study,
                                        _name(t, name))


def field_trend(spark: SparkSession, root: str, name: str | None = None,
                first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    t = Snapshot(spark, root)
    return fields.field_trend(t.papers, t.paper_fields_of_study, t.fields_of_study, _name(t, name),
                              first_year, last_year)


def top_field_trends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the yearly trend of every top-level field and returns it."""
    t = Snapshot(spark, root)
    path = _out(spark, root, out, "top_field_trends")
    replace_table(fields.top_field_trends(t.papers, t.paper_fields_of_study, t.fields_of_study), path)
    return read_back(spark, path)


def venues(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return counts.venues(t.conference_series, t.journals)


def concept_names(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return fields.concept_names(t.paper_fields_of_study, t.fields_of_study)


def venue_output_per_year(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return counts.venue_output_per_year(t.papers, t.journals, t.conference_series)


def field_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return fields.field_cooccurrence(Snapshot(spark, root).paper_fields_of_study)


def field_descendants(spark: SparkSession, root: str) -> DataFrame:
    return fields.field_descendants(Snapshot(spark, root).field_of_study_children)


def field_rollup_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return fields.field_rollup_counts(t.fields_of_study, t.field_of_study_children,
                                      t.paper_fields_of_study, t.papers)


def field_top_authors(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return fields.field_top_authors(t.fields_of_study, t.paper_fields_of_study,
                                    t.paper_author_affiliations, t.papers)


def approx_field_authors(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return fields.approx_field_authors(t.paper_fields_of_study, t.paper_author_affiliations)


def concept_hierarchy_inference(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes each field's inferred parent, and the share of proposals that the known hierarchy has; returns the parents."""
    t = Snapshot(spark, root)
    base = _out(spark, root, out, "concept_hierarchy_inference")
    replace_table(fields.infer_parents(t.paper_fields_of_study, t.fields_of_study), f"{base}/parents")
    parents = read_back(spark, f"{base}/parents")
    replace_table(fields.known_edge_share(parents, t.field_of_study_children), f"{base}/quality")
    return parents


def title_term_trends(spark: SparkSession, root: str) -> DataFrame:
    return counts.title_term_trends(Snapshot(spark, root).papers)


def link_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return counts.link_integrity_report(Snapshot(spark, root))


# -- data quality ------------------------------------------------------------------

def author_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.author_name_variants(Snapshot(spark, root).paper_author_affiliations)


def affiliation_string_matching(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    return quality.affiliation_string_matching(t.paper_author_affiliations, t.affiliations)


def author_disambiguation(spark: SparkSession, root: str) -> DataFrame:
    """Person clusters of author ids sharing a name key and an affiliation or co-author."""
    return disambiguation.author_disambiguation(Snapshot(spark, root).paper_author_affiliations)


def duplicate_title_detection(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_title_detection(Snapshot(spark, root).papers)


def merged_papers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the work of every paper and the link tables between works; returns the counts per work."""
    t = Snapshot(spark, root)
    base = _out(spark, root, out, "merged_papers")
    replace_table(entities.work_ids(t.papers), f"{base}/works")
    works = read_back(spark, f"{base}/works")
    moved = []
    for name, columns in (("paper_author_affiliations", ["paper_id"]), ("paper_references", ["paper_id", "paper_reference_id"]),
                          ("paper_fields_of_study", ["paper_id"])):
        replace_table(entities.with_work_ids(t.table(name), works, *columns), f"{base}/{name}")
        moved.append(read_back(spark, f"{base}/{name}"))
    return entities.work_report(works, *moved)


def conference_subgraph(spark: SparkSession, root: str, field: str | None = None, out: str | None = None) -> DataFrame:
    """Writes the conference papers of a field as a snapshot of its own; returns the rows per table."""
    name = _name(Snapshot(spark, root), field)
    return releases.cut_conference_subgraph(spark, root, name, _out(spark, root, out, "conference_subgraph"))


# -- similarity and recommendation ---------------------------------------------------

def _entity_vectors(t: Snapshot) -> DataFrame:
    return vectors.entity_vectors(t.entity_embeddings)


def vector_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    requested = t.papers.select(F.col("journal_id").alias("entity_id"))
    return similarity.vector_lookup(requested, _entity_vectors(t))


def entity_pair_similarity(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    pairs = similarity.coaffiliation_pairs(t.paper_author_affiliations)
    return similarity.entity_pair_similarity(pairs, _entity_vectors(t))


def paper_pair_similarity(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    pairs = similarity.citation_vector_pairs(t.paper_references, t.paper_embeddings)
    return similarity.paper_pair_similarity(pairs, vectors.paper_vectors(t.paper_embeddings))


def similar_entities(spark: SparkSession, root: str, seed: int | None = None, k: int = 20,
                     min_score: float = 0.0) -> DataFrame:
    t = Snapshot(spark, root)
    ev = _entity_vectors(t)
    seed = seed if seed is not None else similarity.default_entity_seed(ev, "FieldOfStudy")
    return similarity.similar_entities(ev, seed, k, min_score)


def similar_entities_by_type(spark: SparkSession, root: str, seed: int | None = None,
                             target_type: str = "FieldOfStudy", k: int = 20,
                             min_score: float = 0.0) -> DataFrame:
    t = Snapshot(spark, root)
    ev = _entity_vectors(t)
    seed = seed if seed is not None else similarity.default_entity_seed(ev, "FieldOfStudy")
    return similarity.similar_entities(ev, seed, k, min_score, [target_type])


def similar_affiliations(spark: SparkSession, root: str, seed: int | None = None, k: int = 20,
                         min_score: float = 0.0) -> DataFrame:
    t = Snapshot(spark, root)
    ev = _entity_vectors(t)
    if seed is None:
        seed = similarity.default_entity_seed(ev, "Affiliation", t.affiliations, "affiliation_id")
    return similarity.similar_affiliations(ev, t.affiliations, seed, k, min_score)


def similar_venues(spark: SparkSession, root: str, seed: int | None = None, k: int = 20,
                   min_score: float = 0.0) -> DataFrame:
    t = Snapshot(spark, root)
    ev = _entity_vectors(t)
    if seed is None:
        seed = similarity.default_entity_seed(ev, "Journal", t.journals, "journal_id")
    return similarity.similar_venues(ev, t.conference_series, t.journals, seed, k, min_score)


def similar_fields(spark: SparkSession, root: str, seed: int | None = None, k: int = 20,
                   min_score: float = 0.0) -> DataFrame:
    t = Snapshot(spark, root)
    ev = _entity_vectors(t)
    seed = seed if seed is not None else similarity.default_entity_seed(ev, "FieldOfStudy")
    return similarity.similar_fields(ev, t.fields_of_study, seed, k, min_score)


def entity_similarity_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the 20 nearest same-type entities of every entity and returns the table."""
    t = Snapshot(spark, root)
    path = _out(spark, root, out, "entity_similarity_report")
    replace_table(similarity.entity_neighbours(_entity_vectors(t)), path)
    return read_back(spark, path)


def approx_similar_papers(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Approximate k nearest papers by dot product for every paper vector."""
    pv = vectors.paper_vectors(Snapshot(spark, root).paper_embeddings)
    return similarity.approx_paper_neighbours(pv, k)


def paper_topic_clusters(spark: SparkSession, root: str, clusters: int | None = None) -> DataFrame:
    """Each paper's k-means topic cluster with the cluster's five main fields."""
    t = Snapshot(spark, root)
    return topics.paper_topic_clusters(vectors.paper_vectors(t.paper_embeddings), t.paper_fields_of_study,
                                       clusters)


def recommend_by_cocitation(spark: SparkSession, root: str, seed: int | None = None, k: int = 20,
                            min_score: float = 0.0) -> DataFrame:
    t = Snapshot(spark, root)
    seed = seed if seed is not None else recommend.most_cited_reference(t.paper_references)
    return recommend.recommend_by_cocitation(t.paper_references, t.papers, seed, k, min_score)


def recommend_by_cocitation_capped(spark: SparkSession, root: str, seed: int | None = None,
                                   k: int = 20, min_score: float = 0.0,
                                   pair_limit: int = 50) -> DataFrame:
    t = Snapshot(spark, root)
    seed = seed if seed is not None else recommend.default_capped_seed(t.paper_references, pair_limit)
    return recommend.recommend_by_cocitation_capped(t.paper_references, t.papers, seed, k, min_score,
                                                    pair_limit)


def recommend_by_embedding(spark: SparkSession, root: str, seed: int | None = None, k: int = 20,
                           min_score: float = 0.0) -> DataFrame:
    t = Snapshot(spark, root)
    pv = vectors.paper_vectors(t.paper_embeddings)
    seed = seed if seed is not None else recommend.default_embedding_seed(pv)
    return recommend.recommend_by_embedding(pv, t.papers, seed, k, min_score)


def recommend_papers(spark: SparkSession, root: str, seed: int | None = None,
                     method: str = "embedding", k: int = 20, min_score: float = 0.0) -> DataFrame:
    if method not in recommend.METHODS:
        raise ValueError(f"unknown recommendation method: {method!r}")
    t = Snapshot(spark, root)
    pv = vectors.paper_vectors(t.paper_embeddings)
    seed = seed if seed is not None else recommend.default_embedding_seed(pv)
    return recommend.recommend_papers(t.paper_references, pv, t.papers, seed, method, k, min_score)


def paper_recommendation_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the 20 best co-citation partners of every cited paper and returns them."""
    t = Snapshot(spark, root)
    path = _out(spark, root, out, "paper_recommendation_report")
    replace_table(recommend.cocitation_recommendations(t.paper_references, t.papers), path)
    return read_back(spark, path)


# -- text ------------------------------------------------------------------------------

def _model(t: Snapshot) -> text.TfIdfModel:
    return text.TfIdfModel(abstracts.abstract_text(t.paper_abstracts))


def text_similarity(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    model = _model(t)
    ids = model.documents.select("paper_id")
    pairs = (citations.citations(t.paper_references)
             .join(ids, "paper_id", "left_semi")
             .join(ids.withColumnRenamed("paper_id", "paper_reference_id"), "paper_reference_id", "left_semi")
             .select(F.col("paper_id").alias("paper_id1"), F.col("paper_reference_id").alias("paper_id2")))
    return text.text_similarity(model, pairs)


def text_concept_similarity(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    model = _model(t)
    pairs = (t.paper_fields_of_study.select("paper_id", "field_of_study_id").distinct()
             .join(model.documents.select("paper_id"), "paper_id", "left_semi")
             .join(t.fields_of_study.select("field_of_study_id"), "field_of_study_id", "left_semi"))
    return text.text_concept_similarity(model, t.fields_of_study, pairs)


def label_concepts(spark: SparkSession, root: str, k: int = 20, min_score: float = 0.0) -> DataFrame:
    t = Snapshot(spark, root)
    labels = text.label_concepts(_model(t), t.fields_of_study, k, min_score)
    return text.named_labels(labels, t.fields_of_study)


def concept_labelling_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rebuilds abstracts, writes their 20 best concepts and the quarantined rows; returns labels."""
    t = Snapshot(spark, root)
    base = _out(spark, root, out, "concept_labelling_report")
    replace_table(abstracts.invalid_abstracts(t.paper_abstracts), f"{base}/quarantine")
    replace_table(text.label_concepts(_model(t), t.fields_of_study), f"{base}/labels")
    return read_back(spark, f"{base}/labels")


def field_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted top-level fields of papers that have an abstract but no top-level link."""
    t = Snapshot(spark, root)
    docs = abstracts.abstract_text(t.paper_abstracts).select("paper_id", "abstract")
    return classify.label_unlinked_papers(docs, t.paper_fields_of_study, t.fields_of_study)


def tag_entities(spark: SparkSession, root: str) -> DataFrame:
    t = Snapshot(spark, root)
    phrases = tagging.gazetteer(t.fields_of_study, t.affiliations)
    return tagging.tag_tokens(t.papers.select("paper_id", "original_title"), "paper_id",
                              "original_title", phrases)


def learned_entity_recognition(spark: SparkSession, root: str) -> DataFrame:
    """Titles and abstracts tagged token by token by a tagger trained on name matches in titles.

    Returns (paper_id, source, position, token, tag) with source 'title' or 'abstract'.
    """
    t = Snapshot(spark, root)
    titles = t.papers.select("paper_id", F.col("original_title").alias("text"))
    phrases = tagging.gazetteer(t.fields_of_study, t.affiliations)
    model = ner.train_tagger(titles, "paper_id", "text", phrases)
    docs = abstracts.abstract_text(t.paper_abstracts).select("paper_id", F.col("abstract").alias("text"))
    return (ner.apply_tagger(model, titles, "paper_id", "text").withColumn("source", F.lit("title"))
            .unionByName(ner.apply_tagger(model, docs, "paper_id", "text").withColumn("source", F.lit("abstract")))
            .select("paper_id", "source", "position", "token", "tag"))


# -- graph models ------------------------------------------------------------

def graph_embedding_training(spark: SparkSession, root: str, rank: int = 32) -> DataFrame:
    """Vectors of papers, authors, institutions and fields learned from the graph's links."""
    t = Snapshot(spark, root)
    links_df = embedding.graph_links(t.paper_references, t.paper_author_affiliations, t.paper_fields_of_study)
    return embedding.train_node_vectors(links_df, rank=rank)


def link_prediction(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k likeliest new co-authors of every author, from a model trained on the graph's history."""
    t = Snapshot(spark, root)
    return links.link_prediction(t.paper_author_affiliations, t.papers, k)


# -- export ------------------------------------------------------------------------------

def write_csv(spark: SparkSession, root: str, out: str | None = None,
              single_file: bool = True) -> DataFrame:
    """Exports papers per year as headered CSV, replacing the folder, and reads it back."""
    path = _out(spark, root, out, "papers_per_year_csv")
    csv_io.write_csv(fields.papers_per_year(Snapshot(spark, root).papers), path, single_file=single_file)
    return csv_io.scan_csv(spark, path)


def knowledge_graph_triples(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes all links of the graph as (subject_id, relation, object_id) and returns them."""
    t = Snapshot(spark, root)
    path = _out(spark, root, out, "knowledge_graph_triples")
    replace_table(exports.knowledge_graph_triples(t.papers, t.paper_author_affiliations, t.paper_references,
                                                  t.paper_fields_of_study, t.field_of_study_children), path)
    return read_back(spark, path)


def paper_records(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes one JSON document per paper, with all that is linked to it, and returns the documents."""
    t = Snapshot(spark, root)
    records = exports.paper_records(
        t.papers, abstracts.abstract_text(t.paper_abstracts), exports.paper_authors(t.paper_author_affiliations, t.affiliations),
        exports.paper_field_names(t.paper_fields_of_study, t.fields_of_study), t.paper_references, t.journals, t.conference_series)
    path = _out(spark, root, out, "paper_records")
    replace_table(records, path, "json", ignoreNullFields="false")
    return read_back(spark, path, records.schema, "json")
