SELECT * FROM parcels ANTI JOIN billing USING (numero_colis)
