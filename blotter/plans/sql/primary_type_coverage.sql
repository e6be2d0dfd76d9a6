-- Rows per accepted primary type, exact match, absent types at zero.
WITH accepted(primary_type) AS (SELECT unnest(['BATTERY','THEFT','NARCOTICS','ASSAULT','BURGLARY','ROBBERY','DECEPTIVE PRACTICE','OTHER OFFENSE','CRIMINAL DAMAGE','WEAPONS VIOLATION','CRIMINAL TRESPASS','MOTOR VEHICLE THEFT','SEX OFFENSE','INTERFERENCE WITH PUBLIC OFFICER','OFFENSE INVOLVING CHILDREN','PUBLIC PEACE VIOLATION','PROSTITUTION','GAMBLING','CRIM SEXUAL ASSAULT','LIQUOR LAW VIOLATION','CRIMINAL SEXUAL ASSAULT','ARSON','STALKING','KIDNAPPING','INTIMIDATION','CONCEALED CARRY LICENSE VIOLATION','NON - CRIMINAL','HUMAN TRAFFICKING','OBSCENITY','PUBLIC INDECENCY','OTHER NARCOTIC VIOLATION','NON-CRIMINAL','HOMICIDE','NON-CRIMINAL (SUBJECT SPECIFIED)','RITUALISM','DOMESTIC VIOLENCE'])),
c AS (SELECT primary_type, count(*) AS n FROM crime_incidents GROUP BY primary_type)
SELECT a.primary_type, CAST(coalesce(c.n, 0) AS BIGINT) AS rows, coalesce(c.n, 0) > 0 AS present
FROM accepted a LEFT JOIN c ON a.primary_type = c.primary_type
