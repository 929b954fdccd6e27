WITH compared AS (
    SELECT navire_id, a.navire_id IS NULL AS appeared, v.navire_id IS NULL AS vanished,
        concat_ws(',',
            if(a.categorie_navigation IS DISTINCT FROM v.categorie_navigation,
               'categorie_navigation', NULL),
            if(a.constructeur IS DISTINCT FROM v.constructeur, 'constructeur', NULL),
            if(a.materiau IS DISTINCT FROM v.materiau, 'materiau', NULL),
            if(coalesce(a.moteurs, []) IS DISTINCT FROM coalesce(v.moteurs, []), 'moteurs', NULL),
            if(a.navire_annee_construction IS DISTINCT FROM v.navire_annee_construction,
               'navire_annee_construction', NULL),
            if(a.navire_jauge_brute IS DISTINCT FROM v.navire_jauge_brute,
               'navire_jauge_brute', NULL),
            if(a.navire_longueur IS DISTINCT FROM v.navire_longueur, 'navire_longueur', NULL),
            if(a.navire_origine IS DISTINCT FROM v.navire_origine, 'navire_origine', NULL)
        ) AS differing
    FROM (SELECT DISTINCT * FROM navire_archive QUALIFY snapshot_id = max(snapshot_id) OVER ()) AS a
    FULL JOIN vessels AS v USING (navire_id)
)
SELECT navire_id,
    CASE WHEN appeared THEN 'new' WHEN vanished THEN 'removed'
         WHEN differing = '' THEN 'unchanged' ELSE 'modified' END AS change_kind,
    if(change_kind = 'modified', differing, NULL) AS changed_columns
FROM compared
