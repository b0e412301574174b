"""Field lists and column contracts of the warehouse tables.

Staged tables are schema-on-read: each column names a JSON path and a type.
Clean tables have an enforced contract: exact names and types.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
                 "boolean": T.BooleanType(), "double": T.DoubleType(), "date": T.DateType(),
                 "timestamp": T.TimestampType(), "array<string>": T.ArrayType(T.StringType())}


def columns(spec: str) -> T.StructType:
    """A StructType from 'name type, name type' with the handful of types the tables use."""
    fields = []
    for name, type_name in re.findall(r"(\w+) (decimal\(\d+,\d+\)|array<\w+>|\w+)", spec):
        if type_name.startswith("decimal"):
            precision, scale = map(int, re.findall(r"\d+", type_name))
            data_type = T.DecimalType(precision, scale)
        else:
            data_type = _SIMPLE_TYPES[type_name]
        fields.append(T.StructField(name, data_type, True))
    return T.StructType(fields)

MONEY = "decimal(24,6)"

# Staged race columns read from the enclosing meeting: (column, JSON path, type).
MEETING_FIELDS = [
    ("reunion_numOfficiel", "$.numOfficiel", "int"),
    ("reunion_numExterne", "$.numExterne", "int"),
    ("reunion_nature", "$.nature", "string"),
    ("reunion_hippodrome_code", "$.hippodrome.code", "string"),
    ("reunion_hippodrome_libelleCourt", "$.hippodrome.libelleCourt", "string"),
    ("reunion_pays_code", "$.pays.code", "string"),
    ("reunion_pays_libelle", "$.pays.libelle", "string"),
]

# Staged race columns read from the race element: (column, JSON path, type).
RACE_FIELDS = [
    ("numReunion", "$.numReunion", "int"),
    ("numOrdre", "$.numOrdre", "int"),
    ("numExterne", "$.numExterne", "int"),
    ("heureDepart", "$.heureDepart", "bigint"),
    ("libelle", "$.libelle", "string"),
    ("libelleCourt", "$.libelleCourt", "string"),
    ("montantPrix", "$.montantPrix", MONEY),
    ("parcours", "$.parcours", "string"),
    ("distance", "$.distance", "int"),
    ("distanceUnit", "$.distanceUnit", "string"),
    ("corde", "$.corde", "string"),
    ("discipline", "$.discipline", "string"),
    ("specialite", "$.specialite", "string"),
    ("categorieParticularite", "$.categorieParticularite", "string"),
    ("conditionAge", "$.conditionAge", "string"),
    ("conditionSexe", "$.conditionSexe", "string"),
    ("nombreDeclaresPartants", "$.nombreDeclaresPartants", "int"),
    ("montantTotalOffert", "$.montantTotalOffert", MONEY),
    ("montantOffert1er", "$.montantOffert1er", MONEY),
    ("montantOffert2eme", "$.montantOffert2eme", MONEY),
    ("montantOffert3eme", "$.montantOffert3eme", MONEY),
    ("montantOffert4eme", "$.montantOffert4eme", MONEY),
    ("montantOffert5eme", "$.montantOffert5eme", MONEY),
    ("conditions", "$.conditions", "string"),
    ("numCourseDedoublee", "$.numCourseDedoublee", "int"),
    ("statut", "$.statut", "string"),
    ("categorieStatut", "$.categorieStatut", "string"),
    ("dureeCourse", "$.dureeCourse", "int"),
    ("rapportsDefinitifsDisponibles", "$.rapportsDefinitifsDisponibles", "boolean"),
    ("isArriveeDefinitive", "$.isArriveeDefinitive", "boolean"),
    ("isDepartImminent", "$.isDepartImminent", "boolean"),
    ("replayDisponible", "$.replayDisponible", "boolean"),
    ("hippodrome_codeHippodrome", "$.hippodrome.codeHippodrome", "string"),
    ("hippodrome_libelleCourt", "$.hippodrome.libelleCourt", "string"),
    ("hasEParis", "$.hasEParis", "boolean"),
]

# Race parts passed through as JSON text: (column, JSON path).
RACE_JSON_PARTS = [("paris_json", "$.paris"), ("ordreArrivee_json", "$.ordreArrivee")]

# Staged runner columns read from a participants[] element: (column, JSON path, type).
RUNNER_FIELDS = [
    ("idCheval", "$.idCheval", "string"),
    ("nom", "$.nom", "string"),
    ("numPartant", "$.numPartant", "int"),
    ("age", "$.age", "int"),
    ("sexe", "$.sexe", "string"),
    ("race", "$.race", "string"),
    ("statut", "$.statut", "string"),
    ("placeCorde", "$.placeCorde", "int"),
    ("proprietaire", "$.proprietaire", "string"),
    ("entraineur", "$.entraineur", "string"),
    ("driver", "$.driver", "string"),
    ("driverChange", "$.driverChange", "boolean"),
    ("deferre", "$.deferre", "string"),
    ("oeilleres", "$.oeilleres", "string"),
    ("robe_code", "$.robe.code", "string"),
    ("robe_libelleCourt", "$.robe.libelleCourt", "string"),
    ("robe_libelleLong", "$.robe.libelleLong", "string"),
    ("indicateurInedit", "$.indicateurInedit", "boolean"),
    ("musique", "$.musique", "string"),
    ("nombreCourses", "$.nombreCourses", "int"),
    ("nombreVictoires", "$.nombreVictoires", "int"),
    ("nombrePlaces", "$.nombrePlaces", "int"),
    ("nombrePlacesSecond", "$.nombrePlacesSecond", "int"),
    ("nombrePlacesTroisieme", "$.nombrePlacesTroisieme", "int"),
    ("nomPere", "$.nomPere", "string"),
    ("nomMere", "$.nomMere", "string"),
    ("nomPereMere", "$.nomPereMere", "string"),
    ("ordreArrivee", "$.ordreArrivee", "int"),
    ("jumentPleine", "$.jumentPleine", "boolean"),
    ("engagement", "$.engagement", "boolean"),
    ("supplement", "$.supplement", MONEY),
    ("handicapPoids", "$.handicapPoids", MONEY),
    ("poidsConditionMonte", "$.poidsConditionMonte", MONEY),
    ("poidsConditionMonteChange", "$.poidsConditionMonteChange", "boolean"),
    ("allure", "$.allure", "string"),
    ("gainsParticipant_gainsCarriere", "$.gainsParticipant.gainsCarriere", "bigint"),
    ("gainsParticipant_gainsVictoires", "$.gainsParticipant.gainsVictoires", "bigint"),
    ("gainsParticipant_gainsPlace", "$.gainsParticipant.gainsPlace", "bigint"),
    ("gainsParticipant_gainsAnneeEnCours", "$.gainsParticipant.gainsAnneeEnCours", "bigint"),
    ("gainsParticipant_gainsAnneePrecedente", "$.gainsParticipant.gainsAnneePrecedente", "bigint"),
    ("dernierRapportDirect_rapport", "$.dernierRapportDirect.rapport", MONEY),
    ("dernierRapportReference_rapport", "$.dernierRapportReference.rapport", MONEY),
    ("dernierRapportDirect_favoris", "$.dernierRapportDirect.favoris", "boolean"),
]

CLEAN_RACES = columns(
    "race_id string, source_file string, date_str string, start_time timestamp, race_date date, "
    "reunion_numOfficiel int, reunion_numExterne int, numReunion int, numOrdre int, numExterne int, "
    "libelle string, discipline string, distance int, distanceUnit string, nombreDeclaresPartants int, "
    "statut string, corde string, parcours string, conditions string, paris_json string, "
    "ordreArrivee_json string, race_json string")

CLEAN_RUNNERS = columns(
    "runner_id string, race_id string, source_file string, ingested_at timestamp, file_date date, "
    "meeting int, race_number int, numPartant int, horse_id string, nom string, age int, sexe string, "
    "dam_normalized string, sire_normalized string, race string, entraineur string, driver string, "
    "driverChange boolean, deferre string, oeilleres string, musique string, statut string, "
    "nombreCourses int, nombreVictoires int, nombrePlaces int, nombrePlacesSecond int, "
    "nombrePlacesTroisieme int, ordreArrivee int, odds_live decimal(5,1), odds_reference decimal(5,1), "
    "is_favourite boolean, win_rate decimal(24,20), place_rate decimal(24,20), is_winner boolean, "
    "is_top_3 boolean, runner_json string")

FACT_RUNS = columns(
    "runner_id string, race_id string, horse_id string, race_date date, file_date date, numPartant int, "
    "age int, entraineur string, driver string, driverChange boolean, deferre string, oeilleres string, "
    "musique string, statut string, nombreCourses int, nombreVictoires int, nombrePlaces int, "
    "nombrePlacesSecond int, nombrePlacesTroisieme int, win_rate decimal(24,20), place_rate decimal(24,20), "
    "ordreArrivee int, odds_live decimal(5,1), odds_reference decimal(5,1), is_favourite boolean, "
    "is_winner boolean, is_top_3 boolean")

RAW = columns(
    "id bigint, source_file string, file_hash string, json_data string, ingested_at timestamp, "
    "updated_at timestamp, import_count int")

PREDICTIONS = columns(
    "race_id string, horse_id string, numPartant int, pred_score decimal(10,5), prediction_date date, "
    "model_run string, ingested_at timestamp, updated_at timestamp")

# The stored prediction table: published columns plus the date in the race key, its partition.
PREDICTIONS_STORED = columns(
    "race_id string, horse_id string, numPartant int, pred_score decimal(10,5), prediction_date date, "
    "model_run string, ingested_at timestamp, updated_at timestamp, file_date date")

# The stored raw table: published columns plus the delivery time of the stored
# version, the run that last wrote the row, and the file-date partition.
RAW_STORED = columns(
    "id bigint, source_file string, file_hash string, json_data string, ingested_at timestamp, "
    "updated_at timestamp, import_count int, delivered_at timestamp, run_id bigint, file_date date")

FEATURE_STORE = columns(
    "runner_id string, race_date date, start_time timestamp, race_id string, horse_id string, numPartant int, age int, "
    "career_starts int, career_wins int, win_rate double, place_rate double, odds_reference double, is_favourite boolean, "
    "driver_change boolean, shoeing string, blinkers string, distance int, discipline string, declared_runners int, "
    "days_since_last_run int, last_finish int, driver_runs_30d bigint, driver_win_rate_30d double")

# Rankers: ordered features, tree nodes, and the races that each model's first choice won when ``trained`` was tested.
MODEL_FEATURES = columns("model_run string, position int, feature_name string, is_categorical boolean, levels array<string>")
RANKER_NODES = columns("model_run string, tree_id int, node_id int, feature_name string, threshold double, left_levels array<string>, "
                       "missing_left boolean, left_child int, right_child int, leaf_value double")
RANKER_HITS = columns("model_run string, races bigint, hits bigint, trained string")

# What every run leaves behind: the files it loaded and the checks of the layers it built.
LOAD_REPORTS = columns("run string, job string, run_id bigint, table_name string, files_seen bigint, rows_attempted bigint, "
                       "failed_files bigint")
CHECK_RESULTS = columns("run string, job string, run_id bigint, layer string, table_name string, check string, "
                        "column_name string, failures bigint, passed boolean")

RAW_TABLES = {"programme_files": "raw_programme", "runner_files": "raw_runner"}
