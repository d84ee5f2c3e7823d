SELECT id, code, libelle FROM pathologie WHERE code IN ('A00', 'H31', 'O62')
