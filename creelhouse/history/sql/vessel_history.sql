WITH sightings AS (
    SELECT DISTINCT navire_id, snapshot_id, dense_rank() OVER (ORDER BY snapshot_id) AS step,
        categorie_navigation, navire_longueur, coalesce(moteurs, []) AS fitted,
        {'builder': constructeur, 'hull': materiau, 'built': navire_annee_construction,
         'tonnage': navire_jauge_brute, 'origin': navire_origine} AS rest
    FROM navire_archive
),
runs AS (
    SELECT * EXCLUDE (snapshot_id, step), min(snapshot_id) AS valid_from, max(step) AS last_step
    FROM (
        SELECT *, step - row_number() OVER (
            PARTITION BY navire_id, categorie_navigation, navire_longueur, fitted, rest
            ORDER BY step) AS run
        FROM sightings
    )
    GROUP BY ALL
)
SELECT navire_id, (rank() OVER (PARTITION BY navire_id ORDER BY valid_from))::INT AS version_no,
    valid_from, (SELECT min(snapshot_id) FROM sightings WHERE step = last_step + 1) AS valid_to,
    categorie_navigation, navire_longueur, list_unique([e.id FOR e IN fitted])::INT AS nb_moteurs
FROM runs
