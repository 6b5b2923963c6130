"""How the parts around an article are usually worded, for generated training pages.

In a phrase ``#`` stands for a number and ``@`` for a made-up name.
"""

from functools import cache

PHRASES = {
    "menu": """Home|About us|About|Contact|Contact us|News|Sports|Business|Blog|Products|Services|Shop|Support|Help|FAQ
        |Login|Sign in|Register|My account|Next|Previous|Back to top|Skip to content|Site map|Gallery|Events|Forum|Downloads
        |Index|Links|Home > @ > @|Weather|Politics|Opinion|Culture|Travel|Jobs|Search|Menu|Categories|Main page|Members""",
    "header": """@ News|The @ Times|Welcome to @|@ - your daily source for news|Your guide to @|Log in or create an account
        |Today is Monday, @ #, #|Call us: # # #|Free shipping on orders over $#|The official website of @""",
    "notice": """We use cookies to improve your experience.|This site uses cookies. By continuing to browse you agree to our use of cookies.
        |Accept all cookies|Accept|Reject all|Manage preferences|Cookie settings|We value your privacy.
        |We and our partners store information on your device to show personalised ads and content.
        |Please enable JavaScript to view this page.|Your browser is out of date. Please update it to use this website.
        |By using this website you accept our privacy policy and terms of use.|Got it|Learn more about how we use your data.
        |You have # free articles left this month. Subscribe to keep reading.|This website requires your consent.""",
    "advert": """Advertisement|Sponsored|Sponsored content by @|Ad|Advertisements|Buy now and save #%!|Shop now|Order today
        |Get # months free when you sign up today!|Best deals on @ - up to #% off|Limited time offer: only $#
        |Click here to win|Try @ free for # days|Save big on your car insurance today.|Promoted|Compare prices and save money
        |Cheap flights and hotels from $#. Book now!|Special offer! Free delivery on your first order.|Lose weight fast""",
    "sidebar": """Recent posts|Related articles|Related posts|You may also like|Most popular|Most read|Trending now|Archives|Tags
        |Read more|Categories|@ # (#)|Follow us on Facebook|Follow us on Twitter|Share this|Share on Facebook|Tweet|Email this
        |Popular stories|More from @|More in @|Latest news|Editor's picks|About the author|Print this page|Blogroll|Top stories
        |Recommended for you|Share this article with your friends|Recent comments|See also our other stories|Like us""",
    "form": """Subscribe to our newsletter|Sign up for our newsletter|Enter your email address|Your email|Your name|Subscribe|Submit|Send
        |Search this site|Search|Password|Username|Remember me|Forgot your password?|Required fields are marked *
        |Get the latest stories in your inbox every week.|First name|Last name|Message|Sign up|Join our mailing list
        |We will never share your email with anyone.|Select your country|Phone number""",
    "comments": """Great post, thanks for sharing!|I totally agree with you.|Thanks for this, very helpful.|Nice article! I love your blog.
        |I disagree, this is wrong because you forgot @.|LOL|What do you think about @?|This is so true.|Awesome, keep it up!
        |I tried this and it worked for me, thank you so much.|Does anyone know if this works with @?|First!|Well said @.
        |Sorry but I don't think that is right. My friend had the same problem.|Thank you, I really enjoyed reading this.
        |Wow, I had no idea. I will try it with my kids.|@, you are wrong. Read the article again.|Can't wait to try this!
        |I've been doing this for years and it never worked for me.|Interesting read, but I'm not sure I agree.""",
    "footer": """Copyright # @. All rights reserved.|(c) # @|© # @ Inc. All rights reserved.|© #-# @|Privacy policy|Terms of service
        |Terms and conditions|Powered by WordPress|Powered by @|Designed by @|Imprint|Accessibility|Privacy - Terms - Contact
        |All trademarks are property of their respective owners.|Contact: info at @ dot com|Last updated: @ #, #|Disclaimer
        |No part of this site may be reproduced without permission.|Hosted by @|Theme by @|Site by @|You are visitor number #""",
}
COMMENT_HEADS = ("Comments|# comments|# Comments|# responses to @|Leave a reply|Leave a comment|Join the discussion"
                 "|Discussion|Reader comments")
COMMENT_NAMES = "@ says:|@ wrote:|@|@ # at #:# pm|@ on @ #, # at #:#|Posted by @|@ @ # days ago|@ (# hours ago)|Anonymous"
COMMENT_ENDS = "Reply|Report|Like|Quote|Reply to @|# likes|Log in to reply|Post comment"

# Frequent words of prose; the others of a generated article are made-up.
PROSE = """the the the the of of of and and and to to in in in a a a is was was for on that with as by at from it were are
    had has have which their its his her he she they be been this an or not but who when after before into over through
    between during where while most many some other new first two three years year time people city small large water
    would could can will may also more than about one made used found called then there only out up if so such each
    often long old early later three under world day work place house between river history i we my our you your me""".split()


@cache
def phrases(text: str) -> list[str]:
    """The phrases of a list separated by bars."""
    return [p.strip() for p in text.split("|")]
