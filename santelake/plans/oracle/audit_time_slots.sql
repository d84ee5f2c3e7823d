SELECT DISTINCT 'rendez_vous' AS table_name, 'time_slot' AS rule,
       'date_heure_debut,date_heure_fin' AS column_name, id AS row_id
FROM rendez_vous WHERE date_heure_fin <= date_heure_debut
