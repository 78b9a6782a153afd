"""Analyses over the literacy tables: indicators from pupil records, yearly swings, profiles of
municipalities, and how likely each is to reach its next target."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from targetlake.operators.clustering import profile_groups
from targetlake.operators.conform import attach_prefix_lookup, conform_types, decode_columns
from targetlake.operators.indicators import period_target
from targetlake.plans import literacy as L

LITERATE = 743  # Portuguese score from which a pupil counts as literate
PUPIL_INDICATORS = "indicador_microdados"
ENTITY = ("id_municipio", "ano")


def _means(df: DataFrame, keys, columns) -> DataFrame:
    """One row per key with the mean of each column's non-NULL values."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in columns])


# ---------------------------------------------------------------- pupil records


def pupil_indicators(pupils: DataFrame, dictionary: DataFrame, state_map: DataFrame, results: DataFrame) -> L.Conformed:
    """Literacy rate and mean score per municipality, year and network from pupil records, beside
    the published ones (``results``: Silver municipal results).

    A pupil's copies are equal and count once.  Pupils without a year, a known state prefix
    or a known network are left out with a reason; they are picked out before copies are
    dropped, so only the columns and rows that each output needs are shuffled.
    """
    rows = conform_types(
        pupils.select("id_aluno", "ano", "id_municipio", "rede", "presenca", "proficiencia_lp", "peso_aluno"), text_columns=("id_municipio",)
    )
    rows = decode_columns(rows, dictionary, "alunos", ("rede",))
    rows = attach_prefix_lookup(rows, "id_municipio", state_map, "ibge_code", "uf", "uf")
    reason = (
        F.when(F.col("ano").isNull(), "sem_ano").when(F.col("uf").isNull(), "prefixo_desconhecido").when(F.col("rede").isNull(), "rede_desconhecida")
    )
    rows = rows.withColumn("_motivo", reason)
    left_out = rows.where("_motivo is not null").dropDuplicates(["id_aluno"])

    tested = (F.col("presenca") == 1) & F.col("proficiencia_lp").isNotNull() & (F.col("peso_aluno") > 0)
    weight = F.when(tested, F.col("peso_aluno"))
    counted = rows.where("_motivo is null").dropDuplicates(["id_aluno"]).groupBy("ano", "uf", "id_municipio", "rede").agg(
        F.count(F.lit(1)).alias("alunos"),
        F.count_if(tested).alias("avaliados"),
        (100 * F.sum(F.when(F.col("proficiencia_lp") >= LITERATE, weight).otherwise(weight * 0)) / F.sum(weight)).alias("taxa_alfabetizacao"),
        (F.sum(weight * F.col("proficiencia_lp")) / F.sum(weight)).alias("media_portugues"),
    )
    published = results.groupBy("id_municipio", "ano", "rede").agg(
        F.avg("taxa_alfabetizacao").alias("taxa_publicada"), F.avg("media_portugues").alias("media_publicada")
    )
    return L.Conformed(counted.join(published, ["id_municipio", "ano", "rede"], "left").select(*counted.columns, "taxa_publicada", "media_publicada"), left_out)


# ---------------------------------------------------------------- changes from year to year


def _changes(targets: DataFrame, entity: str) -> DataFrame:
    """Rate of each entity in a year and in the year before, where both are known."""
    rates = targets.where(F.col(entity).isNotNull()).groupBy(entity, "ano").agg(F.avg("taxa_alfabetizacao").alias("taxa_alfabetizacao"))
    rates = rates.where("taxa_alfabetizacao is not null")
    before = rates.select(entity, (F.col("ano") + 1).alias("ano"), F.col("taxa_alfabetizacao").alias("taxa_anterior"))
    return rates.join(before, [entity, "ano"]).withColumn("variacao", F.col("taxa_alfabetizacao") - F.col("taxa_anterior"))


def yearly_swings(targets: DataFrame, state_targets: DataFrame, pupils: DataFrame, dictionary: DataFrame, state_map: DataFrame) -> DataFrame:
    """Change of each municipality's rate from the year before, beside its state's change and the
    pupils of its own network tested in both years.  A large change on few pupils is noise."""
    swings = attach_prefix_lookup(_changes(targets, "id_municipio"), "id_municipio", state_map, "ibge_code", "uf", "uf")
    states = _changes(state_targets, "sigla_uf").select(F.col("sigla_uf").alias("uf"), "ano", F.col("variacao").alias("variacao_uf"))

    present = conform_types(pupils.where("presenca = 1").select("id_aluno", "ano", "id_municipio", "rede"), text_columns=("id_municipio",))
    own = decode_columns(present, dictionary, "alunos", ("rede",)).where(F.col("rede") == L.MUNICIPAL_NETWORK)
    tested = own.select(*ENTITY, "id_aluno").distinct().groupBy(*ENTITY).agg(F.count(F.lit(1)).alias("avaliados"))
    earlier = tested.select("id_municipio", (F.col("ano") + 1).alias("ano"), F.col("avaliados").alias("avaliados_anterior"))
    out = swings.join(states, ["uf", "ano"], "left").join(tested, [*ENTITY], "left").join(earlier, [*ENTITY], "left")
    return out.fillna(0, ["avaliados", "avaliados_anterior"]).select(
        "ano", "uf", "id_municipio", "taxa_anterior", "taxa_alfabetizacao", "variacao", "variacao_uf", "avaliados_anterior", "avaliados"
    )


# ---------------------------------------------------------------- profiles

GAP = "gap_taxa_alfabetizacao_municipal_estadual"
TRAITS = ("taxa_alfabetizacao", "deficit_meta", "percentual_participacao", GAP)


def municipal_traits(scorecard: DataFrame, gaps: DataFrame, year: int) -> DataFrame:
    """Result, distance to target, participation and network gap of each municipality in a year."""
    own = _means(scorecard.where(F.col("ano") == year), ("id_municipio", "uf"), TRAITS[:3])
    return own.join(_means(gaps.where(F.col("ano") == year), ("id_municipio",), (GAP,)), "id_municipio", "left")


def vulnerability_profiles(traits: DataFrame) -> DataFrame:
    """Municipalities in three profiles (``perfil``) of alike traits.  Store ``traits`` before."""
    return profile_groups(traits, TRAITS, "perfil").select("id_municipio", "uf", *TRAITS, "perfil")


# ---------------------------------------------------------------- reaching the next target

SIGNALS = ("distancia_meta", "taxa_alfabetizacao", "percentual_participacao", GAP, "media_portugues")


def target_outlook(targets: DataFrame, scorecard: DataFrame, gaps: DataFrame) -> DataFrame:
    """Each municipality and year with a rate and a target for the next year: `SIGNALS` known by
    then, and whether the next year's rate reached that target (``atingiu``, NULL if unknown)."""
    columns = ("taxa_alfabetizacao", "percentual_participacao", *L.TARGET_COLUMNS)
    known = _means(targets.where("id_municipio is not null and ano is not null"), ENTITY, columns).withColumn("seguinte", F.col("ano") + 1)
    known = period_target(known, "seguinte", L.TARGET_PREFIX, "meta").where("taxa_alfabetizacao is not null and meta is not null")
    later = _means(targets, ENTITY, ("taxa_alfabetizacao",)).select(
        "id_municipio", F.col("ano").alias("seguinte"), F.col("taxa_alfabetizacao").alias("taxa_seguinte")
    )
    rows = known.join(later, ["id_municipio", "seguinte"], "left")
    rows = rows.join(_means(scorecard, ENTITY, ("media_portugues",)), [*ENTITY], "left").join(_means(gaps, ENTITY, (GAP,)), [*ENTITY], "left")
    rows = rows.withColumn("distancia_meta", F.col("taxa_alfabetizacao") - F.col("meta"))
    return rows.select(*ENTITY, *SIGNALS, (F.col("taxa_seguinte") >= F.col("meta")).alias("atingiu"))


def _prepared(rows: DataFrame, centre: dict[str, float]) -> DataFrame:
    """Signals as numbers a model can take: a missing one is at the centre of the known ones."""
    return rows.select("*", *[F.coalesce(c, F.lit(centre[c])).alias(f"x_{c}") for c in SIGNALS])


def _trained(rows: DataFrame, share: float | None, path: str) -> PipelineModel | None:
    """A model of the known outcomes, stored at ``path`` and read back (a model fresh from training
    holds on to its session and cannot always be sent to tasks); None if they are all alike."""
    if share is None or not 0 < share < 1:
        return None
    known = rows.where("atingiu is not null").withColumn("label", F.col("atingiu").cast("double"))
    assembler = VectorAssembler(inputCols=[f"x_{c}" for c in SIGNALS], outputCol="features")
    model = LogisticRegression(maxIter=200, tol=1e-9).fit(assembler.transform(known))
    PipelineModel([assembler, model]).write().overwrite().save(path)
    return PipelineModel.load(path)


def _chance(model: PipelineModel | None, share: float, rows: DataFrame) -> DataFrame:
    if model is None:
        return rows.withColumn("probabilidade", F.lit(share))
    return model.transform(rows).withColumn("probabilidade", vector_to_array("probability")[1])


def log_loss(outcome: str, chance: Column) -> Column:
    """Mean log loss of a probability over the rows with a known outcome."""
    given = F.least(F.greatest(F.when(F.col(outcome), chance).otherwise(1 - chance), F.lit(1e-15)), F.lit(1.0))
    return F.avg(F.when(F.col(outcome).isNotNull(), -F.log(given)))


def target_attainment(spark: SparkSession, outlook: DataFrame, folder: str) -> DataFrame:
    """Chance of each row of `target_outlook` to reach the next target, learned from the rows whose
    outcome is known.  Store ``outlook`` before, as it is read several times.

    Writes to ``folder`` the trained model (``modelo``) and a report (``avaliacao``).  For the
    report, a trial model (``modelo_de_prova``) is trained without one municipality in five and
    judged on those: its mean log loss beside that of the overall share.  With outcomes of one kind only there is
    nothing to learn, and every chance is their share; without any it is one half.
    """
    stats = outlook.agg(F.avg(F.col("atingiu").cast("double")).alias("share"), *[F.avg(c).alias(c) for c in SIGNALS]).first().asDict()
    share = 0.5 if stats["share"] is None else stats["share"]
    rows = _prepared(outlook, {c: stats[c] or 0.0 for c in SIGNALS})
    apart = F.crc32("id_municipio") % 5 == 0
    trial = rows.where(~apart)
    of_trial = trial.agg(F.avg(F.col("atingiu").cast("double"))).first()[0]
    model = _trained(trial, of_trial, os.path.join(folder, "modelo_de_prova"))
    held_out = _chance(model, 0.5 if of_trial is None else of_trial, rows.where(apart))
    report = held_out.agg(
        F.count("atingiu").alias("linhas"),
        log_loss("atingiu", F.col("probabilidade")).alias("perda_log"),
        log_loss("atingiu", F.lit(0.5 if of_trial is None else of_trial)).alias("perda_log_sem_modelo"),
    )
    report.write.mode("overwrite").parquet(os.path.join(folder, "avaliacao"))
    model = _trained(rows, stats["share"], os.path.join(folder, "modelo"))
    return _chance(model, share, rows).select(*ENTITY, "distancia_meta", "atingiu", "probabilidade")
