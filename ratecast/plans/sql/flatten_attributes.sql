-- One 0/1 column per attribute flag ('true' in any case, trimmed).
SELECT business_id,
       (coalesce(lower(trim(attributes['BikeRacks'])) = 'true', false))::BIGINT AS BikeRacks,
       (coalesce(lower(trim(attributes['AcceptsCards'])) = 'true', false))::BIGINT AS AcceptsCards,
       (coalesce(lower(trim(attributes['KidFriendly'])) = 'true', false))::BIGINT AS KidFriendly,
       (coalesce(lower(trim(attributes['PatioSeating'])) = 'true', false))::BIGINT AS PatioSeating,
       (coalesce(lower(trim(attributes['TakeoutOffered'])) = 'true', false))::BIGINT AS TakeoutOffered,
       (coalesce(lower(trim(attributes['TvOnSite'])) = 'true', false))::BIGINT AS TvOnSite,
       (coalesce(lower(trim(attributes['PetsWelcome'])) = 'true', false))::BIGINT AS PetsWelcome,
       (coalesce(lower(trim(attributes['AppointmentOnly'])) = 'true', false))::BIGINT AS AppointmentOnly,
       (coalesce(lower(trim(attributes['ServesAlcohol'])) = 'true', false))::BIGINT AS ServesAlcohol
FROM business
