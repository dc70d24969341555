WITH
-- include: manifest
SELECT path, disease, cod_municipio, year FROM _manifest
