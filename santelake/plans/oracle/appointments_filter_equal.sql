SELECT * FROM rendez_vous WHERE type_rdv_code = 'VISD' AND lieu = 'Domicile'
