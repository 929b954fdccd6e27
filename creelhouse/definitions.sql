-- Terms shared by the statements in the packages' sql folders.
WITH
vessels AS (SELECT DISTINCT * FROM navire_peche_anonymise),
cards AS (
    SELECT DISTINCT *,
        regexp_replace(carte_annee, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS card_year
    FROM pecheur_anonymise
),
cells AS (SELECT DISTINCT * FROM carroyage_peche),
calendar AS (SELECT DATE '1990-01-01' + n::INT AS date_id FROM range(22280) AS days(n)),

-- A campaign with its dates inside the calendar, and its card, captain and vessel if they exist.
campaigns AS (
    SELECT c.*, cards.carte_id, cards.capitaine_id, vessels.navire_id,
        if(year(campagne_date_debut) BETWEEN 1990 AND 2050, campagne_date_debut, NULL) AS started,
        if(year(campagne_date_fin) BETWEEN 1990 AND 2050, campagne_date_fin, NULL) AS ended,
        year(started)::INT AS annee,
        if(campagne_date_fin >= campagne_date_debut,
           campagne_date_fin - campagne_date_debut, NULL)::INT AS duree_jours
    FROM (SELECT DISTINCT * FROM campagne_peche) AS c
    LEFT JOIN cards ON cards.carte_id = campagne_carte_id
    LEFT JOIN vessels ON vessels.navire_id = carte_autorisation_navire_id
),

-- A capture with the name of its species, and what it inherits from its campaign.
captures AS (
    SELECT c.*, k.started, k.annee, k.carte_id, k.capitaine_id, k.navire_id,
        k.campagne_id IS NOT NULL AS has_campaign,
        capture_poids_entier_total AS kilos,
        max(capture_categorie_nom)
            OVER (PARTITION BY capture_categorie_code, left(capture_produit, 400)) AS species_name
    FROM (SELECT DISTINCT * FROM capture_peche) AS c
    LEFT JOIN campaigns AS k ON k.campagne_id = capture_campagne_id
),

listed_engines AS (
    SELECT navire_id, unnest(moteurs) AS e, generate_subscripts(moteurs, 1) AS place FROM vessels
),
engines AS (
    SELECT navire_id, e.id AS moteur_id, e.usage, e.marque, e.carburant, place
    FROM listed_engines
    WHERE e.id IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY navire_id, e.id)
),
main_engines AS (
    SELECT navire_id, moteur_id, left(marque, 200) AS marque, left(carburant, 60) AS carburant,
        coalesce(usage = 'Principale', false) AS is_main
    FROM engines
    QUALIFY row_number() OVER (PARTITION BY navire_id ORDER BY is_main DESC, place) = 1
),
fleet AS (
    SELECT *,
        (SELECT count(*) FROM engines WHERE engines.navire_id = v.navire_id)::INT AS nb_moteurs,
        if(regexp_full_match(trim(navire_annee_construction, ' '), '[+-]?[0-9]+'),
           TRY_CAST(navire_annee_construction AS INT), NULL) AS built,
        2026 - if(built BETWEEN 1950 AND 2026, built, NULL) AS vessel_age,
        CASE WHEN navire_longueur >= 15 THEN '15 m et plus'
             WHEN navire_longueur >= 10 THEN '10 à 15 m'
             WHEN navire_longueur >= 6 THEN '6 à 10 m'
             WHEN navire_longueur > 0 THEN 'Moins de 6 m' END AS length_band
    FROM vessels AS v
),

listed_fisheries AS (
    SELECT carte_id, unnest(carte_pecherie_specifique_details) AS e,
        generate_subscripts(carte_pecherie_specifique_details, 1) AS place
    FROM cards
),
card_fisheries AS (
    SELECT carte_id, e.code, e.nom, e.zone, e.taille, e.periode, e.quantite, e.description
    FROM listed_fisheries
    WHERE e.code IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY carte_id, e.code)
),

listed_zones AS (SELECT capture_id, unnest(capture_zone_details) AS e FROM captures),
capture_zones AS (
    SELECT capture_id, e.zone_peche_id, max(e.label) AS label,
        (count(*) OVER (PARTITION BY capture_id))::INT AS nb_zones
    FROM listed_zones
    WHERE e.zone_peche_id IS NOT NULL
    GROUP BY capture_id, e.zone_peche_id
),
zone_shares AS (
    SELECT *, kilos / nb_zones AS shared_kilos,
        coalesce(max(label) OVER (PARTITION BY zone_peche_id), 'Zone inconnue') AS zone_label
    FROM capture_zones JOIN captures USING (capture_id)
),

-- Every amount of every fee object; those of unambiguous lists; those of listed fee types.
listed_fees AS (
    SELECT campagne_id, objects, frais_id, montant
    FROM (
        SELECT campagne_id, len(campagne_frais_details) AS objects,
            unnest(campagne_frais_details, recursive := true)
        FROM campaigns
    ) UNPIVOT (montant FOR frais_id IN (
        mat, glace, vivre, appats, divers, stockage, carburant, petit_mat, lubrifiant,
        commerciaux, exceptionnel, entretien_bateau, entretien_moteur
    ))
),
fee_amounts AS (SELECT campagne_id, frais_id, montant FROM listed_fees WHERE objects = 1),
fee_lines AS (
    SELECT * FROM fee_amounts JOIN frais USING (frais_id) JOIN campaigns USING (campagne_id)
),

persons AS (
    SELECT id AS personne_id,
        coalesce(max(nullif(trim(town, ' '), '')), 'Non renseignée') AS commune,
        max(born) AS date_naissance, max(sex) AS sexe,
        bool_or(captain) AS est_capitaine, bool_or(NOT captain) AS est_patron
    FROM (
        SELECT capitaine_id, capitaine_commune, capitaine_date_naissance, capitaine_sexe, true
        FROM cards
        UNION ALL
        SELECT patron_pecheur_id, patron_pecheur_commune, patron_pecheur_date_naissance,
            patron_pecheur_sexe, false
        FROM cards
    ) AS mentions(id, town, born, sex, captain)
    WHERE id IS NOT NULL
    GROUP BY id
),
cards_in_force AS (
    SELECT * FROM cards WHERE capitaine_id IS NOT NULL AND carte_autorisation_statut IS NULL
),
active_cards AS (
    SELECT * FROM cards_in_force
    WHERE card_year = '2026' AND carte_date_delivrance BETWEEN '1990-01-01' AND '2026-06-30'
),
active_people AS (
    SELECT *,
        if(date_naissance <= '2026-06-30', 2026 - year(date_naissance), NULL) AS fisher_age,
        (SELECT count(DISTINCT card_year) FROM cards_in_force
         WHERE capitaine_id = personne_id AND card_year <= '2026') AS experience,
        (SELECT min(card_year) FROM cards_in_force WHERE capitaine_id = personne_id) AS first_year
    FROM persons
    WHERE personne_id IN (SELECT capitaine_id FROM active_cards)
),

newest_deliveries AS (
    SELECT * FROM campagne_maj
    QUALIFY row_number()
        OVER (PARTITION BY campagne_id ORDER BY extracted_at DESC, delivery_id DESC) = 1
),

datasets(dataset, id_property, list_property) AS (
    VALUES ('navire_peche_anonymise', 'navire_id', 'moteurs'),
        ('pecheur_anonymise', 'carte_id', 'carte_pecherie_specifique_details'),
        ('campagne_peche', 'campagne_id', 'campagne_frais_details'),
        ('capture_peche', 'capture_id', 'capture_zone_details'),
        ('carroyage_peche', 'carroyage_id', NULL)
),
parsed_pages AS (
    SELECT *,
        if(json_valid(body), body, NULL) AS doc,
        if(json_type(doc, '$.data') = 'ARRAY', json_extract(doc, '$.data[*]'), NULL) AS items,
        coalesce(http_status < 400 AND items IS NOT NULL, false) AS readable,
        coalesce(json_extract(doc, '$.hasNextPage')::VARCHAR = 'true', false) AS goes_on,
        list_sort([k FOR k IN json_keys(doc, '$.paramsNextPageQuery') IF k <> 'apiKey']) AS names
    FROM (SELECT DISTINCT * FROM api_pages)
),
logged_pages AS (
    SELECT *,
        if(readable AND goes_on AND len(names) > 0,
           [[k, json_extract(doc, '/paramsNextPageQuery/' || k)::VARCHAR] FOR k IN names],
           NULL) AS next_cursor,
        count(*) OVER (PARTITION BY portal_id, snapshot_id, dataset) AS chain_length
    FROM parsed_pages
),
page_elements AS (
    SELECT portal_id, snapshot_id, dataset, page_no,
        generate_subscripts(items, 1)::INT AS record_no, unnest(items) AS element
    FROM parsed_pages
),
chains AS (
    SELECT portal_id, snapshot_id, dataset, count(*) AS pages,
        coalesce(sum(len(items)) FILTER (readable), 0)::BIGINT AS records,
        min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
        bool_and(readable AND page_no BETWEEN 1 AND chain_length
                 AND if(page_no < chain_length, next_cursor IS NOT NULL, NOT goes_on))
            AND count(next_cursor) = count(DISTINCT next_cursor) AS complete
    FROM logged_pages
    GROUP BY ALL
),
downloads AS (
    SELECT portal_id, snapshot_id, sum(pages)::BIGINT AS pages,
        sum(records) FILTER (id_property IS NOT NULL)::BIGINT AS records,
        count(id_property) FILTER (complete) = 5 AS succeeded
    FROM chains LEFT JOIN datasets USING (dataset)
    GROUP BY ALL
)
