-- Histogram of the number of missing columns per extract row.
-- DuckDB SQL over the source tables, registered as views under their names.
WITH props AS (
    -- properties: copies once, NaN as NULL
    SELECT DISTINCT
           id,
           parcelid,
           airconditioningtypeid,
           architecturalstyletypeid,
           CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END AS basementsqft,
           CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS bathroomcnt,
           CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS bedroomcnt,
           buildingclasstypeid,
           buildingqualitytypeid,
           CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END AS calculatedbathnbr,
           CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS calculatedfinishedsquarefeet,
           CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END AS finishedsquarefeet12,
           fips,
           CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END AS fullbathcnt,
           CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS garagecarcnt,
           heatingorsystemtypeid,
           latitude,
           longitude,
           CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS lotsizesquarefeet,
           CASE WHEN isnan(numberofstories) THEN NULL ELSE numberofstories END AS numberofstories,
           CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS poolcnt,
           propertycountylandusecode,
           propertylandusetypeid,
           propertyzoningdesc,
           CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END AS rawcensustractandblock,
           regionidcity,
           regionidcounty,
           regionidzip,
           CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END AS roomcnt,
           storytypeid,
           typeconstructiontypeid,
           CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS unitcnt,
           yearbuilt,
           CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END AS structuretaxvaluedollarcnt,
           CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS taxvaluedollarcnt,
           assessmentyear,
           CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END AS landtaxvaluedollarcnt,
           CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS taxamount,
           taxdelinquencyflag,
           censustractandblock
    FROM properties_2017
),
preds AS (
    SELECT DISTINCT id AS prediction_id, parcelid, CASE WHEN isnan(logerror) THEN NULL ELSE logerror END AS logerror, transactiondate
    FROM predictions_2017
),
latest AS (
    SELECT parcelid, max(transactiondate) AS latest_date
    FROM preds
    WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL
    GROUP BY parcelid
),
latest_preds AS (
    SELECT pr.* FROM preds pr JOIN latest l ON pr.parcelid = l.parcelid AND pr.transactiondate = l.latest_date
),
extract AS (
    SELECT p.*, lp.prediction_id, lp.logerror, lp.transactiondate, ac.airconditioningdesc, ast.architecturalstyledesc, bc.buildingclassdesc, hs.heatingorsystemdesc, lu.propertylandusedesc, st.storydesc, tc.typeconstructiondesc
    FROM props p
    JOIN latest_preds lp ON lp.parcelid = p.parcelid
    LEFT JOIN airconditioningtype ac ON ac.airconditioningtypeid = p.airconditioningtypeid
    LEFT JOIN architecturalstyletype ast ON ast.architecturalstyletypeid = p.architecturalstyletypeid
    LEFT JOIN buildingclasstype bc ON bc.buildingclasstypeid = p.buildingclasstypeid
    LEFT JOIN heatingorsystemtype hs ON hs.heatingorsystemtypeid = p.heatingorsystemtypeid
    LEFT JOIN propertylandusetype lu ON lu.propertylandusetypeid = p.propertylandusetypeid
    LEFT JOIN storytype st ON st.storytypeid = p.storytypeid
    LEFT JOIN typeconstructiontype tc ON tc.typeconstructiontypeid = p.typeconstructiontypeid
    WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
),
per_row AS (
    SELECT CAST(id IS NULL AS INTEGER) + CAST(parcelid IS NULL AS INTEGER) + CAST(airconditioningtypeid IS NULL AS INTEGER) + CAST(architecturalstyletypeid IS NULL AS INTEGER) + CAST(basementsqft IS NULL AS INTEGER) + CAST(bathroomcnt IS NULL AS INTEGER) + CAST(bedroomcnt IS NULL AS INTEGER) + CAST(buildingclasstypeid IS NULL AS INTEGER) + CAST(buildingqualitytypeid IS NULL AS INTEGER) + CAST(calculatedbathnbr IS NULL AS INTEGER) + CAST(calculatedfinishedsquarefeet IS NULL AS INTEGER) + CAST(finishedsquarefeet12 IS NULL AS INTEGER) + CAST(fips IS NULL AS INTEGER) + CAST(fullbathcnt IS NULL AS INTEGER) + CAST(garagecarcnt IS NULL AS INTEGER) + CAST(heatingorsystemtypeid IS NULL AS INTEGER) + CAST(latitude IS NULL AS INTEGER) + CAST(longitude IS NULL AS INTEGER) + CAST(lotsizesquarefeet IS NULL AS INTEGER) + CAST(numberofstories IS NULL AS INTEGER) + CAST(poolcnt IS NULL AS INTEGER) + CAST(propertycountylandusecode IS NULL AS INTEGER) + CAST(propertylandusetypeid IS NULL AS INTEGER) + CAST(propertyzoningdesc IS NULL AS INTEGER) + CAST(rawcensustractandblock IS NULL AS INTEGER) + CAST(regionidcity IS NULL AS INTEGER) + CAST(regionidcounty IS NULL AS INTEGER) + CAST(regionidzip IS NULL AS INTEGER) + CAST(roomcnt IS NULL AS INTEGER) + CAST(storytypeid IS NULL AS INTEGER) + CAST(typeconstructiontypeid IS NULL AS INTEGER) + CAST(unitcnt IS NULL AS INTEGER) + CAST(yearbuilt IS NULL AS INTEGER) + CAST(structuretaxvaluedollarcnt IS NULL AS INTEGER) + CAST(taxvaluedollarcnt IS NULL AS INTEGER) + CAST(assessmentyear IS NULL AS INTEGER) + CAST(landtaxvaluedollarcnt IS NULL AS INTEGER) + CAST(taxamount IS NULL AS INTEGER) + CAST(taxdelinquencyflag IS NULL AS INTEGER) + CAST(censustractandblock IS NULL AS INTEGER) + CAST(prediction_id IS NULL AS INTEGER) + CAST(logerror IS NULL AS INTEGER) + CAST(transactiondate IS NULL AS INTEGER) + CAST(airconditioningdesc IS NULL AS INTEGER) + CAST(architecturalstyledesc IS NULL AS INTEGER) + CAST(buildingclassdesc IS NULL AS INTEGER) + CAST(heatingorsystemdesc IS NULL AS INTEGER) + CAST(propertylandusedesc IS NULL AS INTEGER) + CAST(storydesc IS NULL AS INTEGER) + CAST(typeconstructiondesc IS NULL AS INTEGER) AS m FROM extract
)
SELECT CAST(m AS INTEGER) AS num_cols_missing, m / 50.0 * 100 AS pct_cols_missing, count(*) AS num_rows
FROM per_row GROUP BY m
