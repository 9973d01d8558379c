-- The label-volume bands, each from its `least` to its `most` labels.
SELECT *
FROM (
    VALUES ('1 étiquette', 1, 1), ('2 étiquettes', 2, 2), ('3 étiquettes', 3, 3),
           ('4 à 8 étiquettes', 4, 8), ('9+ étiquettes', 9, 1e30)
) AS bands (band, least, most)
